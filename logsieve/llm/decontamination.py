"""Detects benchmark passages in documents using a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles. A
document contains a window only if it has all of its shingles. With shingles ordered by ascending
corpus frequency, the prefix that a match must share is therefore just the rarest one (Chaudhuri et
al., 2006), so only that one is indexed. A shared shingle determines the window's start position.
Length and position filters prune candidates that cannot fit; the rest are verified word by word.

The corpus is scanned twice regardless of benchmark size: once for shingle frequencies and once for
matches. If the index is estimated to be small, it is broadcast and no text is shuffled. Otherwise a
fixed-size Bloom filter is broadcast, and only the words around the shingles that pass it go into a
salted join. Only built-in Spark functions are used.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    array_remove,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from logsieve.llm.tables import exclude_documents
from logsieve.plans.joins import join_salted
from logsieve.plans.scratch import stored
from logsieve.plans.settings import get_broadcast_bytes

# All non-alphanumeric ASCII characters.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_BYTES_PER_ELEMENT = 16
_BYTES_PER_WINDOW = 64
_BYTES_PER_FILTER_SLOT = 32
# Offsets of the 6-bit fields in a shingle hash that select its bits in a Bloom filter slot.
_FILTER_BIT_SOURCES = (46, 52, 58)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return one row per row of `documents`, describing its overlap with the `benchmark` items.

    Text is split into words on ASCII punctuation, control characters and spaces, and A-Z is
    lowercased. A null text has no words. A window is `window_words` consecutive words of an item,
    or the whole item if it is shorter. Items with no words or a null `item_id` are ignored.

    The output has `doc_id`, `text_hash` and `n_words`, plus `spans`, the maximal word ranges
    covered by matching windows, as `start` and exclusive `end`; `n_hit`, their total length; and
    `item_ids`, the sorted, distinct ids of the items that have a window in the document.

    Duplicate documents each get a row, while duplicate items count once. Other columns are ignored.
    An empty `documents` gives no rows, and an empty `benchmark` leaves every document clean.
    """
    text_fields = struct(
        xxhash64("text").alias("text_hash"), _words(col("text")).alias("words")
    )
    # Use a generator so that these fields are evaluated once per text rather than once per match.
    texts = documents.select("doc_id", inline(array(text_fields)))
    windows = stored(
        _build_windows(benchmark, window_words, shingle_words), "benchmark-windows"
    )
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    postings = _build_postings(texts, widths or [shingle_words])
    if _fits_broadcast(windows):
        matches = _matches_by_broadcast(postings, windows)
    else:
        matches = _matches_by_shuffle(postings, windows, window_words)
    merged = _aggregate_matches(matches).withColumn(
        "spans", _merge_spans(col("occurrences"))
    )
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + span.end - span.start
    )
    return _replicate_rows(merged, col("copies")).select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contamination = find_contamination(documents, benchmark, window_words)
    return exclude_documents(documents, contamination.where(col("n_hit") > 0))


def _words(text: Column) -> Column:
    normalized = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _shingle_hash(
    words: Column, start: Column, width: Column, max_width: int
) -> Column:
    """Hash `width` words. Collisions are harmless because matches are verified on the words."""
    return xxhash64(*(when(width > n, get(words, start + n)) for n in range(max_width)))


def _build_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each distinct `window` with its `item_ids`, ordered `shingles` and shingle `width`."""
    items = benchmark.select("item_id", _words(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window, width = col("window"), col("width")
    offsets = sequence(lit(0), size(window) - width)
    shingles = transform(
        offsets, lambda offset: _shingle_hash(window, offset, width, shingle_words)
    )
    return (
        items.where(isnotnull("item_id") & (size("words") > 0))
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("width", least(size(window), lit(shingle_words)))
        .withColumn("shingles", shingles)
    )


def _fits_broadcast(windows: DataFrame) -> bool:
    """Return whether the window index and its shingle list fit within the broadcast threshold."""
    content = concat_ws("", "window", col("item_ids").cast("array<string>"))
    n_elements = size("window") + size("item_ids") + size("shingles")
    row_bytes = (
        octet_length(content) + n_elements * _BYTES_PER_ELEMENT + _BYTES_PER_WINDOW
    )
    return (windows.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_bytes(
        windows.sparkSession
    )


def _build_postings(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each text into one row per `shingle` and `position`, plus one `header` row.

    The rows stay within generated code, so they reference the text's words without copying them.
    """
    words = col("words")
    position = col("position")
    width = lit(widths[0]) if len(widths) == 1 else explode(lit(widths))
    return (
        texts.withColumn("width", width)
        .withColumn("position", explode(sequence(lit(-1), size(words) - 1)))
        .withColumn("header", (position < 0) & (col("width") == widths[0]))
        .withColumn("shingle", _shingle_hash(words, position, col("width"), widths[-1]))
        .drop("width")
    )


def _matches_by_broadcast(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Join postings to the broadcast prefix index, keeping headers and verified window matches."""
    benchmark_shingles = broadcast(
        _explode_shingles(windows).select("shingle").distinct()
    )
    index = _build_prefix_index(
        windows, postings.join(benchmark_shingles, "shingle", "left_semi")
    )
    prefixes = broadcast(index.withColumnRenamed("shingle", "prefix"))
    join_condition = (col("shingle") == col("prefix")) & _contains_window(
        col("position")
    )
    return (
        postings.join(prefixes, join_condition, "left")
        .where(col("header") | isnotnull("window"))
        .withColumn("n_words", size("words"))
    )


def _matches_by_shuffle(
    postings: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Find the same matches as the broadcast path with a salted join, for an index of any size.

    Each posting carries only the surrounding words that a window could cover.
    """
    index = _build_prefix_index(
        windows, _apply_bloom_filter(postings, _explode_shingles(windows))
    )
    excerpt_start = greatest(col("position") - window_words + 1, lit(0))
    excerpts = _apply_bloom_filter(postings, index).withColumns(
        {
            "n_words": size("words"),
            "words": F.slice("words", excerpt_start + 1, 2 * window_words - 1),
            "place": col("position") - excerpt_start,
        }
    )
    excerpts = stored(excerpts, "excerpts")
    candidates = join_salted(excerpts.where(col("position") >= 0), index, ["shingle"])
    verified = candidates.where(_contains_window(col("place")))
    return verified.unionByName(excerpts.where("header"), allowMissingColumns=True)


def _apply_bloom_filter(postings: DataFrame, shingles: DataFrame) -> DataFrame:
    """Keep headers and the postings that pass a Bloom filter built from `shingles`.

    The filter is a table of as many 64-bit slots as fit in a broadcast. A few false positives pass.
    """
    n_slots = max(
        1, get_broadcast_bytes(shingles.sparkSession) // _BYTES_PER_FILTER_SLOT
    )
    slot = pmod("shingle", lit(n_slots))
    bit_positions = (
        shiftright("shingle", n).bitwiseAND(63).cast("int") for n in _FILTER_BIT_SOURCES
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = shingles.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))
    might_contain = (slot == col("slot")) & (col("bits").bitwiseAND(mask) == mask)
    return (
        postings.join(broadcast(bloom), might_contain, "left")
        .where(col("header") | isnotnull("bits"))
        .drop("slot", "bits")
    )


def _explode_shingles(windows: DataFrame) -> DataFrame:
    return windows.select(
        "window", "item_ids", posexplode("shingles").alias("offset", "shingle")
    )


def _build_prefix_index(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each window by its rarest `shingle` in `postings`, with that shingle's `offset`."""
    shingles = _explode_shingles(windows)
    frequencies = postings.groupBy("shingle").count()
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset")
    index = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "item_ids")
        .agg(F.min(sort_key).alias("rarest"))
        .select("window", "item_ids", "rarest.shingle", "rarest.offset")
    )
    return stored(index, "prefix-index")


def _contains_window(prefix_position: Column) -> Column:
    """Check whether `words` contains `window` with its prefix shingle at `prefix_position`."""
    length = size("window")
    n_words = size("words")
    start = prefix_position - col("offset")
    in_bounds = (length <= n_words) & (start >= 0) & (start + length <= n_words)
    return when(in_bounds, F.slice("words", start + 1, length) == col("window"))


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct document and collect its verified `occurrences`."""
    start = col("position") - col("offset")
    span = struct(start.alias("start"), (start + size("window")).alias("end"))
    return (
        matches.select(
            "doc_id",
            "text_hash",
            col("n_words").cast("long"),
            "header",
            when(isnotnull("window"), span).alias("occurrence"),
            "item_ids",
        )
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            count_if("header").alias("copies"),
            collect_set("occurrence").alias("occurrences"),
            _union_arrays("item_ids"),
        )
    )


def _union_arrays(col_name: str) -> Column:
    """Aggregate an array column into the sorted union of each group's arrays."""
    return sort_array(array_distinct(flatten(collect_set(col_name)))).alias(col_name)


def _merge_spans(occurrences: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted separately, gaps are exactly where a start exceeds the previous end.
    """
    bounds = arrays_zip(
        sort_array(occurrences["start"]).alias("start"),
        array_prepend(sort_array(occurrences["end"]), -1).alias("end_before"),
    )
    gaps = F.filter(
        bounds, lambda bound: isnull(bound.start) | (bound.start > bound.end_before)
    )

    def gaps_to_spans(gap_array: Column) -> Column:
        next_gaps = F.slice(gap_array, 2, size(gap_array))
        return transform(
            next_gaps,
            lambda gap, i: struct(
                gap_array[i]["start"].alias("start"), gap.end_before.alias("end")
            ),
        )

    return transform(array(gaps), gaps_to_spans)[0]


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row `n_copies` times, exploding in two steps to keep array sizes bounded."""
    chunk_size = 2**16
    chunks = df.withColumn(
        "before", explode(sequence(lit(0), n_copies - 1, lit(chunk_size)))
    )
    copy_indices = sequence(lit(1), least(n_copies - col("before"), lit(chunk_size)))
    return chunks.withColumn("copy", explode(copy_indices))
