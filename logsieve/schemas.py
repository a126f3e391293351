"""Schemas and sentinel values for the tables the library reads and writes."""

ERROR, WARNING, NOTICE = 1, 2, 3
LEVELS = (ERROR, WARNING, NOTICE)

# Sentinel values of ops_message_pattern_id that do not reference a catalog rule.
POSTED_RULE_ID = 0
INLINE_RULE_ID = 9999

# Log shared by a job's parallel tasks. Its line numbers are not meaningful to readers.
SHARED_LOG_NAME = "runjob.out"

# Width of the message column, in code points.
MAX_MESSAGE_LENGTH = 4000

LOG_CHUNKS = """
    log_id STRING, chunk_seq BIGINT, text STRING, tid BIGINT, task_id BIGINT,
    pfw_attempt_id BIGINT, execname STRING, log_file STRING, ingest_time TIMESTAMP_NTZ"""

LOG_FILES = "log_id STRING, file_text STRING"

LOG_MANIFEST = """
    log_id STRING, task_id BIGINT, pfw_attempt_id BIGINT, execname STRING, log_file STRING,
    open_mode STRING, usedb BOOLEAN, config_id BIGINT, opened_at TIMESTAMP_NTZ"""

MATCH_RULES = """
    id BIGINT, pattern STRING, lvl INT, only_matched STRING, number_of_lines INT, priority INT,
    execname STRING, used STRING"""

IGNORE_RULES = "pattern STRING, execname STRING, used STRING"

FILTER_RULES = """
    seq BIGINT, replace_pattern STRING, with_pattern STRING, execname STRING, used STRING"""

INLINE_CONFIGS = """
    config_id BIGINT, override STRING,
    patterns ARRAY<STRUCT<pattern: STRING, lvl: STRING, priority: STRING, execname: STRING,
                          number_of_lines: STRING, only_matched: STRING>>,
    excludes ARRAY<STRUCT<pattern: STRING, execname: STRING>>,
    filters ARRAY<STRUCT<replace_pattern: STRING, with_pattern: STRING, execname: STRING>>"""

POSTED_MESSAGES = """
    pfw_attempt_id BIGINT, task_id BIGINT, text STRING, level INT, log_file STRING,
    line_no BIGINT, ingest_time TIMESTAMP_NTZ"""

# Message table schema expected by downstream SQL consumers.
LEGACY_MESSAGES = """
    task_id BIGINT, pfw_attempt_id BIGINT, message_time TIMESTAMP_NTZ, message_lvl INT,
    ops_message_pattern_id BIGINT, message STRING, log_file STRING, log_line BIGINT"""

# Scanned messages are keyed by log ID and first line. Posted messages have neither.
MESSAGES = LEGACY_MESSAGES + ", log_id STRING, head_line BIGINT, complete BOOLEAN"

REJECTED_MESSAGES = MESSAGES + ", reject_reason STRING"

TASK_IDS = "task_id BIGINT"

TASK_RUNS = """
    task_id BIGINT, parent_task_id BIGINT, pfw_attempt_id BIGINT, execname STRING,
    exec_host STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, status INT"""


def get_column_names(flat_schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return [field.split()[0] for field in flat_schema.split(",")]


MESSAGE_COLUMNS = get_column_names(MESSAGES)
LEGACY_MESSAGE_COLUMNS = get_column_names(LEGACY_MESSAGES)
MESSAGE_KEY = ["log_id", "head_line"]
