"""Extract errors, warnings and notices from raw pipeline task logs into a table using Spark."""

from logsieve.jobs.monitor import monitor_logs, monitor_site
from logsieve.operators.lines import clean_chunks, number_lines
from logsieve.operators.lookup import group_by_task, messages_for_tasks
from logsieve.operators.messages import extract_messages, post_messages
from logsieve.rules import (
    Catalog,
    FilterRule,
    IgnoreRule,
    MatchRule,
    RuleSet,
    inline_rules,
)
from logsieve.session import build_session
from logsieve.sources.archive import Archive
from logsieve.sources.message_store import DatabaseStore, MessageStore
from logsieve.sources.site import Site
from logsieve.sources.task_index import TaskIndex

__all__ = [
    "Archive",
    "Catalog",
    "DatabaseStore",
    "FilterRule",
    "IgnoreRule",
    "MatchRule",
    "MessageStore",
    "RuleSet",
    "Site",
    "TaskIndex",
    "build_session",
    "clean_chunks",
    "extract_messages",
    "group_by_task",
    "inline_rules",
    "messages_for_tasks",
    "monitor_logs",
    "monitor_site",
    "number_lines",
    "post_messages",
]
