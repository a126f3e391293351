"""Pure Python reference implementation of the full log scan, to verify the distributed scan."""

import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import groupby
from typing import NamedTuple

from logsieve import RuleSet


class LineClassification(NamedTuple):
    """The properties of a line that determine message boundaries."""

    owes: int
    traceback: bool
    frame: bool
    restart: bool


def find_message_spans(
    lines: list[LineClassification],
) -> Iterator[tuple[int, int, int]]:
    """Yields each message's first and last line index and the number of lines still expected."""
    first = 0
    while first < len(lines):
        last, remaining = first, lines[first].owes
        while remaining > 0 and last + 1 < len(lines) and not lines[last + 1].restart:
            last += 1
            num_frames = sum(line.frame for line in lines[first + 1 : last + 1])
            remaining = (
                lines[first].owes
                - (last - first)
                + 2 * num_frames * lines[first].traceback
            )
        if remaining >= 0:
            yield first, last, remaining
        first = last + 1


def scan(
    chunks: list[dict], rules: RuleSet, idle_timeout: timedelta = timedelta.max
) -> list[dict]:
    """Deduplicates the chunks, scans each log and returns the message table rows."""
    unique_chunks = sorted(
        {(chunk["log_id"], chunk["chunk_seq"]): chunk for chunk in chunks}.items()
    )
    logs = groupby(
        (chunk for _, chunk in unique_chunks), key=lambda chunk: chunk["log_id"]
    )
    return [row for _, log in logs for row in _scan_log(list(log), rules, idle_timeout)]


def clean_chunk_text(chunk: dict, rules: RuleSet) -> str:
    text = (chunk["text"] or "").rstrip()
    for rule in _get_rules_in_scope(rules.filters, chunk):
        text = text.replace(rule.find, rule.replacement)
    return text


def _scan_log(
    chunks: list[dict], rules: RuleSet, idle_timeout: timedelta
) -> Iterator[dict]:
    lines, classifications = [], []
    for chunk_index, chunk in enumerate(chunks):
        last_seen = max(
            (earlier["ingest_time"] for earlier in chunks[:chunk_index]),
            default=datetime.max,
        )
        timed_out = chunk["ingest_time"] - last_seen > idle_timeout
        traceback_rules = [
            rule
            for rule in _get_rules_in_scope(rules.matches, chunk)
            if "Traceback" in rule.pattern
        ]
        for line_index, text in enumerate(clean_chunk_text(chunk, rules).split("\n")):
            rule, head_text, continuation_lines = _classify(text, chunk, rules)
            lines.append(
                {"text": text, "chunk": chunk, "rule": rule, "opening": head_text}
            )
            classifications.append(
                LineClassification(
                    continuation_lines,
                    [rule] == traceback_rules[-1:],
                    "File" in text,
                    timed_out and not line_index,
                )
            )

    for first, last, remaining in find_message_spans(classifications):
        head = lines[first]
        last_chunk = lines[last]["chunk"]
        text = "\n".join(
            [head["opening"], *(line["text"] for line in lines[first + 1 : last + 1])]
        )
        yield {
            "task_id": (
                last_chunk["task_id"]
                if last_chunk.get("tid") is None
                else last_chunk["tid"]
            ),
            "pfw_attempt_id": last_chunk["pfw_attempt_id"],
            "message_time": parse_log_timestamp(clean_chunk_text(last_chunk, rules))
            or last_chunk["ingest_time"],
            "message_lvl": head["rule"].lvl,
            "ops_message_pattern_id": head["rule"].rule_id,
            "message": text if len(text) <= 4000 else f"{text:.3998}?",
            "log_file": last_chunk.get("log_file") or "",
            "log_line": (
                0
                if "runjob.out" in (head["chunk"].get("log_file") or "")
                else first + 1
            ),
            "log_id": last_chunk["log_id"],
            "head_line": first + 1,
            "complete": remaining == 0,
        }


def _get_rules_in_scope(rules: tuple, chunk: dict) -> list:
    exec_names = [] if chunk["execname"] is None else chunk["execname"].split(",")
    return [rule for rule in rules if rule.scope in {"global", *exec_names}]


def _classify(line: str, chunk: dict, rules: RuleSet) -> tuple:
    def find_matches(candidate_rules: tuple) -> list[tuple]:
        results = (
            (rule, re.search(f"(?is){rule.pattern}", line))
            for rule in _get_rules_in_scope(candidate_rules, chunk)
        )
        return [
            (match.start(), -i, rule, match[0])
            for i, (rule, match) in enumerate(results)
            if match
        ]

    if find_matches(rules.ignores) or not find_matches(rules.matches):
        return None, None, -1
    *_, rule, matched_text = min(find_matches(rules.matches))
    if rule.only_matched and rule.number_of_lines > 0:
        return rule, matched_text, 0
    return rule, line, max(0, rule.number_of_lines - 1 + line.endswith(":"))


def parse_log_timestamp(text: str) -> datetime | None:
    for sep in "-/":
        pattern = rf"(DDDD){sep}(DD){sep}(DD)\s+(DD):(DD):(DD)(?:\.(D*))?".replace(
            "D", "[0-9]"
        )
        if match := re.search(pattern, text):
            *fields, fraction = match.groups("")
            try:
                return datetime(*map(int, fields), int(f"{fraction:0<6.6}"))
            except ValueError:
                return None
    return None
