"""Generate a synthetic site whose tables cover the edge cases their schemas allow."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from logsieve.sources.site import TABLES
from tests.builders import (
    LINES,
    RULES,
    make_arrow_table,
    message,
    at_minute,
    make_random_chunks,
)

LIVE_LOGS = {
    "big": 150,
    "": 9,
    "a\tb%": 14,
    "é/ü": 20,
    **{f"log{n}": 4 + n for n in range(14)},
}
FILE_LOGS = [
    "_hidden",
    ".dot",
    "x.gz",
    "a b+c%41",
    "dir/name:1",
    "[*]?",
    "empty",
    "lost",
    "stray",
]
TASKS = range(1, 61)


def write_edge_case_site(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    chunks = make_random_chunks(seed, LIVE_LOGS)
    chunks.append(
        {**chunks[0], "log_id": "long", "text": "fatal it's " + "\U0001f4a5" * 4100}
    )
    tables = {
        "log_chunks": chunks,
        "log_files": _files(rng),
        "log_manifest": _make_manifest(rng),
        "posted_messages": _make_posts(rng),
        "task_message": _make_messages(rng),
        "task_ids": [{"task_id": task_id} for task_id in (1, 1, 2, 7, None, -4)],
        "task_runs": _make_tasks(rng),
        **_make_rule_tables(),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, TABLES[name]), folder / f"{name}.parquet")


def _make_rule_tables() -> dict[str, list[dict]]:
    enabled_fields = {"execname": "global", "used": "y"}
    match_rules = [
        {
            "id": rule.rule_id,
            "pattern": rule.pattern,
            "lvl": rule.lvl,
            "only_matched": "Y" if rule.only_matched else "n",
            "number_of_lines": rule.number_of_lines,
            "priority": rule.rule_id // 2,
            "execname": rule.scope,
            "used": "y",
        }
        for rule in RULES.matches
    ]
    match_rules += [
        {
            "id": 7,
            "pattern": "heartbeat",
            "number_of_lines": 2,
            **enabled_fields,
            "used": "Y",
        },
        {"id": 8, "pattern": "step [0-9", **enabled_fields},
        {"id": 9, "pattern": "", **enabled_fields},
        {
            "id": 10,
            "pattern": r"Traceback \(most",
            **enabled_fields,
            "execname": "o'clock",
        },
        {
            "id": 11,
            "pattern": r"\d o.$",
            "lvl": 4,
            "number_of_lines": -3,
            **enabled_fields,
        },
        {"id": 12, "pattern": "step", "used": "y"},
    ]
    ignore_rules = [
        {**enabled_fields, "pattern": rule.pattern, "execname": rule.scope}
        for rule in RULES.ignores
    ]
    ignore_rules += [
        ignore_rules[0],
        {"pattern": "(", **enabled_fields},
        {"pattern": "finished", **enabled_fields},
        {},
    ]
    filter_rules = [
        {
            "seq": 9,
            "replace_pattern": "$TMP/",
            "with_pattern": "$1\\\n",
            **enabled_fields,
        },
        {
            "seq": 2,
            "replace_pattern": "/scratch/",
            "with_pattern": "$TMP/",
            "execname": "coadd",
            "used": "y",
        },
        {"seq": 1, "replace_pattern": "[dbg] ", **enabled_fields},
        {"seq": 3, "replace_pattern": "", "with_pattern": "x", **enabled_fields},
        {
            "seq": 4,
            "replace_pattern": "\U0001f4a5\U0001f4a5",
            "with_pattern": "\U0001f4a5!",
            **enabled_fields,
        },
        {"seq": 5, "replace_pattern": "error", "execname": "gone"},
    ]
    inline_patterns = [
        {"pattern": "heartbeat", "lvl": "3"},
        {"lvl": "2"},
        {"pattern": "warn"},
        {"pattern": "step", "priority": "3", "only_matched": "Y", "execname": "coadd"},
        {"pattern": "Traceback", "lvl": "high", "priority": "-1"},
        {"pattern": "(("},
    ]
    inline_filters = [{"replace_pattern": "item", "with_pattern": "[dbg] object"}]
    configs = [
        {
            "config_id": 1,
            "patterns": inline_patterns,
            "excludes": [{"pattern": "disk"}],
            "filters": inline_filters,
        },
        {
            "config_id": 2,
            "override": "tRuE",
            "patterns": inline_patterns,
            "filters": inline_filters,
        },
        {"config_id": 3, "override": "true"},
    ]
    return {
        "ops_message_pattern": match_rules,
        "ops_message_ignore": ignore_rules,
        "ops_message_filter": filter_rules,
        "inline_configs": configs,
    }


def _files(rng: random.Random) -> list[dict]:
    texts = {
        log_id: rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + rng.choice(["\n", "\r\n"]).join(rng.choices(LINES, k=15))
        + rng.choice(["", "\n", "\n\n"])
        for log_id in FILE_LOGS
    }
    texts |= {"empty": "", "lost": None}
    return [{"log_id": log_id, "file_text": text} for log_id, text in texts.items()]


def _make_manifest(rng: random.Random) -> list[dict]:
    log_ids = [
        name
        for name in [*LIVE_LOGS, *FILE_LOGS, "unused"]
        if name not in ("log3", "stray")
    ]
    return [
        {
            "log_id": log_id,
            "task_id": rng.choice([task_id] * 9 + [None]),
            "pfw_attempt_id": rng.choice([task_id % 2] * 9 + [None]),
            "execname": rng.choice(["calib", "coadd", None]),
            "log_file": rng.choice(
                ["a.log", "a.log", "x/b\t%09.log", "", f"{task_id}.log", None]
            ),
            "open_mode": rng.choice(["w", "a", "a", "a", "a", None, "r"]),
            "usedb": rng.choice([True, True, None, False]),
            "config_id": rng.choice([None, None, 1, 1, 2, 3, 404]),
            "opened_at": at_minute(rng.randrange(5)),
        }
        for task_id, log_id in enumerate(log_ids, start=1)
    ]


def _make_posts(rng: random.Random) -> list[dict]:
    posts = [
        {
            "pfw_attempt_id": rng.choice([0, 1, 1, None]),
            "task_id": rng.choice([1, 1, 2, 3, None]),
            "text": rng.choice(
                ["job's done ", "", None, "\U0001f4a5" * 4000, "x" * 4001]
            ),
            "level": rng.choice([1, 1, 2, 9, None]),
            "log_file": rng.choice([None, "", "a.log"]),
            "line_no": rng.choice([None, 4]),
            "ingest_time": at_minute(rng.randrange(120)),
        }
        for _ in range(80)
    ]
    return posts + posts[:4] * 10


def _make_messages(rng: random.Random) -> list[dict]:
    rows = [
        message(
            rng.choice(
                [
                    None,
                    *LINES,
                    *["\n".join([LINES[0], *rng.choices(LINES[:6], k=4)])] * 5,
                ]
            ),
            task_id=rng.choice([1] * 20 + [*TASKS[:45], 999]),
            pfw_attempt_id=rng.randrange(3),
            message_time=rng.choice(
                [at_minute(5 * rng.randrange(70))] * 15 + [datetime(1969, 1, 1)]
            ),
            message_lvl=rng.choice([1, 1, 1, 2, 2, 3, 0, None]),
            ops_message_pattern_id=rng.choice([0, 1, 2, 2, 3, 77, 9999]),
            log_file=rng.choice([None, "", "a.log"]),
            log_id=rng.choice([None, "big", "log1", "gone"]),
            head_line=rng.choice([None, *range(1, 40)]),
            complete=rng.random() < 0.9,
        )
        for _ in range(300)
    ]
    return rows + rows[:10] * 3


def _make_tasks(rng: random.Random) -> list[dict]:
    """Build a task graph with a long chain, a cycle with a tail, a self-loop and an orphan."""
    parents = {task_id: task_id - 1 for task_id in range(21, 40)} | {
        40: 41,
        41: 42,
        42: 40,
        43: 40,
        44: 44,
    }
    return [
        {
            "task_id": task_id,
            "parent_task_id": parents.get(
                task_id, rng.choice([None, 777, task_id // 3])
            ),
            "pfw_attempt_id": task_id % 17,
            "execname": rng.choice(["calib", "calib,calib", "coadd,,calib", "", None]),
            "exec_host": rng.choice(["n1", "N1", "n2", "n3", "n4", None]),
            "start_time": rng.choice([at_minute(0), at_minute(100), None]),
            "status": 1 if 24 <= task_id <= 44 else rng.choice([0, 0, 0, 1, -9, None]),
        }
        for task_id in TASKS
    ]
