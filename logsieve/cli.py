"""Turns the raw output of pipeline tasks into a table of errors, warnings and notices."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from logsieve import queries, schemas
from logsieve.analysis.archive_search import search_archive
from logsieve.jobs.archiving import archived_logs, prune_archive
from logsieve.jobs.finished_logs import scan_log_folder
from logsieve.jobs.monitor import monitor_site
from logsieve.jobs.rejects import replay_rejects
from logsieve.jobs.reporting import output_totals
from logsieve.session import build_session
from logsieve.sources.archive import Archive
from logsieve.sources.database import Database
from logsieve.sources.message_store import DatabaseStore, MessageStore
from logsieve.sources.site import Site
from logsieve.sources.table import Table
from logsieve.sources.task_index import TaskIndex
from logsieve.streaming.extraction import monitor_live
from logsieve.streaming.following import scan_growing_files
from logsieve.streaming.job import await_termination, read_stream

AnyTable = TypeVar("AnyTable", bound=Table)


def monitor(spark: SparkSession, given: Namespace) -> DataFrame:
    """Archive and scan all of a site's logs, using each log's own options."""
    rules_path = given.rules or given.site
    database = _database(spark, given)
    return monitor_site(
        spark, given.site, rules_path, given.output, given.label, database
    )


def scan_folder(spark: SparkSession, given: Namespace) -> DataFrame:
    """Scan a folder of finished log files."""
    site = Site(spark, given.site)
    store = scan_log_folder(
        given.folder, site.manifest, site.load_rules(), given.output
    )
    return store.messages.read()


def watch(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run monitor as a streaming job over chunks that land in a folder as Parquet files."""
    site = Site(spark, given.site)
    chunks = read_stream(spark, given.folder, schemas.LOG_CHUNKS)
    database = _database(spark, given)
    rules = site.with_configs((database or site).catalog.load())
    job = monitor_live(
        chunks, rules, given.output, None, lambda: site.manifest, database
    )
    await_termination(job.start(given.every))
    return job.result()


def tail(spark: SparkSession, given: Namespace) -> DataFrame:
    """Incrementally scan the log files in a folder while they are being written."""
    site = Site(spark, given.site)
    rules = site.load_rules()
    job = scan_growing_files(
        spark, given.folder, lambda: site.manifest, rules, given.output
    )
    await_termination(job.start(given.every))
    return job.result()


def post(spark: SparkSession, given: Namespace) -> DataFrame:
    """Store a site's posted messages, and show the rejected ones."""
    database = _database(spark, given)
    store = (
        DatabaseStore(database, given.output)
        if database
        else MessageStore(spark, given.output)
    )
    # Prefix the label: the monitor writes to the same tables and may use the same label.
    label = given.label and f"posts-{given.label}"
    store.append_posts(Site(spark, given.site).posts, label)
    return store.rejects.read()


def replay(spark: SparkSession, given: Namespace) -> DataFrame:
    """Move repairable rejects to the messages table, and show the remaining rejects."""
    store = MessageStore(spark, given.output)
    _require_existing_table(store.rejects)
    replay_rejects(store, Site(spark, given.site).tasks)
    return store.rejects.read()


def index(spark: SparkSession, given: Namespace) -> DataFrame:
    """Append Parquet files of messages to a table optimized for lookups by task."""
    task_index = TaskIndex(spark, given.index)
    commit_number = task_index.append(
        spark.read.schema(schemas.MESSAGES).parquet(given.folder), given.label
    )
    task_index.merge_recent()
    return task_index.read_commits(commit_number, commit_number)


def lookup(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show the stored messages for the given tasks."""
    if given.source.startswith("jdbc:"):
        messages = Database(spark, given.source).messages_for_tasks(given.task_ids)
    else:
        message_table = MessageStore(spark, given.source).messages
        table = (
            message_table
            if message_table.exists()
            else _require_existing_table(TaskIndex(spark, given.source))
        )
        messages = table.lookup(given.task_ids)
    return messages.orderBy("task_id", "message_time")


def compact(spark: SparkSession, given: Namespace) -> DataFrame:
    """Rewrite the archive and the message tables without their superseded rows."""
    archive = Archive(spark, f"{given.output}/archive")
    store = MessageStore(spark, given.output)
    for table in (archive, _require_existing_table(store.messages), store.rejects):
        if any(commit.kind != "append" for commit in table.commits.live()[1:]):
            table.compact()
    return output_totals(archive, store)


def prune(spark: SparkSession, given: Namespace) -> DataFrame:
    """Drop the old logs of tasks that succeeded, and list the folders that can now be deleted."""
    site = Site(spark, given.site)
    archive = _require_existing_table(Archive(spark, f"{given.output}/archive"))
    logs = archived_logs(archive, site.manifest)
    prune_result = prune_archive(archive, logs, site.tasks, given.before)
    return spark.createDataFrame(
        [(path,) for path in prune_result.superseded], "superseded STRING"
    )


def search(spark: SparkSession, given: Namespace) -> DataFrame:
    """Search the archive, and show each matching line with its log and task."""
    archive = _require_existing_table(Archive(spark, f"{given.output}/archive"))
    return search_archive(archive, given.patterns, Site(spark, given.site).manifest)


def show_log(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show one archived log."""
    archive = _require_existing_table(Archive(spark, f"{given.output}/archive"))
    if given.text:
        archive.export_log(given.name, given.text)
    return archive.read_log(given.name).orderBy("line_no")


def query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run one of the built-in queries on a site."""
    return queries.discover_queries()[given.query](spark, given.site)


def _database(spark: SparkSession, given: Namespace) -> Database | None:
    return Database(spark, given.database) if given.database else None


def _require_existing_table(table: AnyTable) -> AnyTable:
    """Return the table, or exit if it is missing so a mistyped path is not treated as empty."""
    if not table.exists():
        raise SystemExit(f"Nothing has been written to {table.path}")
    return table


_ARGUMENTS = {
    "site": {"help": "folder of the site's input tables"},
    "output": {"help": "folder of the archive, the messages and the rejects"},
    "source": {"help": "an output folder, an index, or the JDBC URL of a database"},
    "index": {"help": "folder of the table by task"},
    "before": {
        "type": datetime.fromisoformat,
        "help": "time by which a task must have ended",
    },
    "patterns": {
        "nargs": "+",
        "help": "regular expressions, in which case does not matter",
    },
    "folder": {"help": "folder of incoming files"},
    "name": {"help": "name under which the log is archived"},
    "task_ids": {"type": int, "nargs": "+"},
    "query": {
        "choices": sorted(queries.discover_queries()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "--rules": {"help": "folder of the rule tables, if they are not the site's"},
    "--database": {
        "help": "JDBC URL to read the catalog from and to insert the messages into"
    },
    "--text": {"help": "also write the bare text to this new folder"},
    "--label": {"help": "name of this run, so that repeating it writes nothing twice"},
    "--every": {
        "help": 'keep running, with a batch at this interval, such as "1 minute"'
    },
    "--save": {"help": "write the whole result as Parquet to this new folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to show if the result is not saved",
    },
}

_COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame], list[str]] = {
    monitor: ["site", "output", "--rules", "--database", "--label"],
    scan_folder: ["site", "folder", "output"],
    watch: ["site", "folder", "output", "--every", "--database"],
    tail: ["site", "folder", "output", "--every"],
    post: ["site", "output", "--label", "--database"],
    replay: ["site", "output"],
    index: ["folder", "index", "--label"],
    lookup: ["source", "task_ids"],
    compact: ["output"],
    prune: ["site", "output", "before"],
    search: ["site", "output", "patterns"],
    show_log: ["output", "name", "--text"],
    query: ["query", "site"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in [*arg_names, "--save", "--rows"]:
            subparser.add_argument(name, **_ARGUMENTS[name])
    given = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("logsieve").setLevel(logging.INFO)
    result = given.run(build_session(), given)
    if given.save:
        result.write.parquet(given.save)
    else:
        result.show(given.rows, truncate=False if given.run is prune else 80)
