"""List, read and write plain files on executors, using any file system that Arrow supports.

Spark's built-in text source lists all files on the driver, skips empty files, and cannot start at a
byte offset. Its writer cannot reproduce a text byte for byte.
"""

import os
import re
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marker file indicating that the logs in its directory and subdirectories will no longer grow.
FINISHED_MARKER = "_FINISHED"

LISTING_SCHEMA = pa.schema(
    [
        ("log_id", pa.string()),
        ("path", pa.string()),
        ("size", pa.int64()),
        ("finished", pa.bool_()),
    ]
)
READ_SCHEMA = pa.schema(
    [
        ("text", pa.binary()),
        *((name, pa.int64()) for name in ("earlier", "count", "reached")),
    ]
)

COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|gz|lz4|zst)$"

# Readers would treat files with these names as hidden, partially written or compressed.
_RESERVED_NAME_PATTERN = re.compile(
    r"^[._]|\.(?=(?:_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zstd?)$)"
)
_HIDDEN_FILE_PATTERN = re.compile(r"^[._]|\._COPYING_$")
_EMPTY_NAME = "%"

_MAX_PLANNING_ENTRIES = 1000
_LISTING_BATCH_SIZE = 10_000
_BYTES_PER_BATCH = 8 * 2**20

# Maps a directory prefix to the IDs of the tasks that list it. Not every directory has an entry.
ListingAssignments = dict[str, list[int]]


def encode_file_name(log_id: str) -> str:
    """Percent-encode a log ID so that it is safe to use as a file name."""
    encoded = _RESERVED_NAME_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", quote(log_id, safe="")
    )
    return encoded or _EMPTY_NAME


def plan_teams(folder_uri: str, listers: int) -> ListingAssignments:
    """Assign listing tasks to subdirectories recursively until subdirectories outnumber tasks.

    This keeps all tasks busy on trees with few top-level directories, such as year/month layouts.
    Each unassigned directory is listed by a single task, so the plan stays valid as the tree changes.
    """
    system, root = _open(folder_uri)
    assignments = {}
    pending = [("", list(range(listers)))]
    while pending:
        prefix, task_ids = pending.pop()
        assignments[prefix], folder = task_ids, f"{root}/{prefix}"
        if len(task_ids) == 1:
            continue
        subdirs = sorted(
            f"{prefix}{name}/"
            for name, info in islice(
                _entries(system, folder, bool(prefix)), _MAX_PLANNING_ENTRIES
            )
            if (info or system.get_file_info(folder + name)).type
            == fs.FileType.Directory
        )
        if len(subdirs) <= len(task_ids):
            pending += [
                (path, task_ids[i :: len(subdirs)]) for i, path in enumerate(subdirs)
            ]
    return assignments


def list_files(
    folder_uri: str, lister: int, teams: ListingAssignments
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files assigned to task `lister`, yielding `LISTING_SCHEMA` batches.

    Tasks that share a directory hash-partition its entries by name. Files and subdirectories that
    are deleted during the listing are skipped.
    """
    system, root = _open(folder_uri)

    def walk(prefix: str, task_ids: list[int], finished: bool) -> Iterator[dict]:
        # Check for the marker first, so that the sizes reported for finished files are final.
        finished = (
            finished
            or system.get_file_info(f"{root}/{prefix}{FINISHED_MARKER}").is_file
        )
        for name, info in _entries(system, f"{root}/{prefix}", bool(prefix)):
            path = prefix + name
            assigned_ids = teams.get(f"{path}/") or [
                task_ids[zlib.crc32(name.encode()) % len(task_ids)]
            ]
            if lister not in assigned_ids:
                continue
            info = info or system.get_file_info(f"{root}/{path}")
            if info.type == fs.FileType.Directory:
                yield from walk(f"{path}/", assigned_ids, finished)
            elif info.is_file and lister == assigned_ids[0]:
                log_id = "" if path == _EMPTY_NAME else unquote(path)
                yield {
                    "log_id": log_id,
                    "path": path,
                    "size": info.size,
                    "finished": finished,
                }

    files = walk("", teams[""], False)
    while batch_rows := list(islice(files, _LISTING_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch_rows, LISTING_SCHEMA)


def have_changed(
    paths: pa.Array, ends: pa.Array, tails: pa.Array, folder_uri: str
) -> pa.Array:
    """Return whether the bytes before each end offset differ from the expected tail.

    Files with a null or empty tail are reported as unchanged without being read.
    """
    system, root = _open(folder_uri)
    changed = [
        bool(tail) and _read(system, f"{root}/{path}", end - len(tail), end) != tail
        for path, end, tail in zip(
            paths.to_pylist(), ends.to_pylist(), tails.to_pylist()
        )
    ]
    return pa.array(changed, pa.bool_())


def count_line_feeds(
    paths: pa.Array, starts: pa.Array, ends: pa.Array, folder_uri: str
) -> pa.Array:
    """Return each byte range's line feed `count` and the offset `after` the last one, if any."""
    system, root = _open(folder_uri)
    results = []
    for path, start, end in zip(
        paths.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        text = _read(system, f"{root}/{path}", start, end)
        results.append(
            (
                text.count(b"\n"),
                start + text.rfind(b"\n") + 1 if b"\n" in text else None,
            )
        )
    return pa.array(results, pa.struct([("count", pa.int64()), ("after", pa.int64())]))


def read_ranges(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Read bytes `start` to `end` of each row's `path` and append the `READ_SCHEMA` columns.

    `text` contains `count` lines and is truncated after the last line feed unless the range is
    `final`. `reached` is the resulting file offset. A compressed file yields no text until it is
    final, and then yields multiple rows, with `earlier` counting the lines in the preceding rows.
    """
    system, root = _open(folder_uri)
    for batch in batches:
        row_indices, results, buffered_bytes = [], [], 0
        for row_index, byte_range in enumerate(
            batch.select(["path", "start", "end", "final"]).to_pylist()
        ):
            preceding_lines = 0
            for text, end_offset in _read_complete_lines(system, root, **byte_range):
                line_count = text.count(b"\n") + (text[-1:] not in (b"", b"\n"))
                row_indices.append(row_index)
                results.append((text, preceding_lines, line_count, end_offset))
                preceding_lines = preceding_lines + line_count
                buffered_bytes = buffered_bytes + len(text)
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield _append_read_columns(batch, row_indices, results)
                    row_indices, results, buffered_bytes = [], [], 0
        if row_indices:
            yield _append_read_columns(batch, row_indices, results)


def write_files(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each `file_text` to a file named after its `log_id` and yield per-batch `files` counts.

    Each file is written under a hidden name and renamed once complete, so task retries and
    streaming readers never see a partial file.
    """
    system, folder = _open(folder_uri)
    for batch in batches:
        for log_id, text in zip(batch["log_id"].to_pylist(), batch["file_text"]):
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.as_buffer())
            system.move(temp_path, f"{folder}/{encode_file_name(log_id)}")
        yield pa.record_batch({"files": [len(batch)]})


def extend_files(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Like `write_files`, but append only the bytes beyond each file's current size."""
    system, folder = _open(folder_uri)
    for batch in batches:
        for log_id, text in zip(batch["log_id"].to_pylist(), batch["file_text"]):
            path = f"{folder}/{encode_file_name(log_id)}"
            current_size = system.get_file_info(path).size or 0
            with system.open_append_stream(path, compression=None) as stream:
                stream.write(text.as_buffer()[current_size:])
        yield pa.record_batch({"files": [len(batch)]})


def _open(folder_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))


def _entries(
    system: fs.FileSystem, folder: str, may_be_gone: bool
) -> Iterator[tuple[str, fs.FileInfo | None]]:
    """Yield each non-hidden entry's name, with its `FileInfo` if that needs no extra I/O."""
    try:
        if isinstance(system, fs.LocalFileSystem):
            with os.scandir(folder) as entries:
                yield from (
                    (entry.name, None)
                    for entry in entries
                    if not _HIDDEN_FILE_PATTERN.search(entry.name)
                )
        else:
            infos = system.get_file_info(fs.FileSelector(folder))
            yield from (
                (info.base_name, info)
                for info in infos
                if not _HIDDEN_FILE_PATTERN.search(info.base_name)
            )
    except FileNotFoundError:
        if not may_be_gone:
            raise


def _read(system: fs.FileSystem, path: str, start: int, end: int) -> bytes:
    if start == end:
        return b""
    with system.open_input_file(path) as file:
        return file.read_at(end - start, start)


def _read_complete_lines(
    system: fs.FileSystem, root: str, path: str, start: int, end: int, final: bool
) -> Iterator[tuple[bytes, int]]:
    if not re.search(COMPRESSED_SUFFIX_PATTERN, path):
        text = _read(system, f"{root}/{path}", start, end)
        text = text if final else text[: text.rfind(b"\n") + 1]
        yield text, start + len(text)
    elif final and start < end:
        remainder = b""
        with system.open_input_stream(f"{root}/{path}") as stream:
            while block := stream.read(_BYTES_PER_BATCH):
                lines, separator, remainder = (remainder + block).rpartition(b"\n")
                yield lines + separator, end
        yield remainder, end
    else:
        yield b"", start


def _append_read_columns(
    batch: pa.RecordBatch, rows: list[int], results: list[tuple]
) -> pa.RecordBatch:
    read_columns = pa.array(results, pa.struct(READ_SCHEMA)).flatten()
    return pa.record_batch(
        [*batch.take(rows).columns, *read_columns],
        [*batch.schema.names, *READ_SCHEMA.names],
    )
