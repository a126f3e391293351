"""Column expressions that apply a rule set to text.

Rules are embedded in the query plan as array and map literals, so the plan size barely depends on
the rule count. Every expression here reads the row's `execname`, plus `config_id` and `usedb` if
rules are selected per log, and `own_rules` if row-level rules are joined.

Most lines match no rule, so a single-pass prefilter searches each line for all rule keywords, and
only rules whose keyword occurs are evaluated. Rules without a keyword must be evaluated on every
line, so only they get a dedicated expression, in which the pattern is compiled once.

Matching runs in the JVM, except for "deep" rules, which could cause a JVM stack overflow. If there
are any, lines containing their keywords are evaluated in Python by `rules.deep`.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_union,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    find_in_set,
    flatten,
    from_json,
    lit,
    regexp_extract_all,
    regexp_instr,
    replace,
    rlike,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from logsieve.functions.text import trim_end
from logsieve.rules import deep, entries
from logsieve.rules.entries import (
    ANY_LINE,
    FILTER_RULE_TYPE,
    IGNORE_RULE_TYPE,
    MATCH_RULE_TYPE,
)
from logsieve.rules.model import GLOBAL_SCOPE, TRACEBACK_MARKER, RuleSet
from logsieve.rules.patterns import MAX_KEYWORD_LENGTH, MIN_KEYWORD_LENGTH


def scope_columns(rules: RuleSet) -> list[str]:
    """Return the names of the columns that determine which rules apply to a row."""
    per_log_columns = ["config_id", "usedb"] if rules.per_log else []
    return ["execname", *per_log_columns, *(["own_rules"] if rules.joined else [])]


def applicable_filters(rules: RuleSet) -> Column:
    """Return the row's filter rules in order, as structs of `seq`, `find` and `replacement`."""
    filters = _nested_literal(
        [asdict(rule) for rule in rules.filters], f"ARRAY<{FILTER_RULE_TYPE}>"
    )
    all_filters = _prepend_row_rules("filters", filters, rules)
    return F.filter(all_filters, lambda rule: _applies(rule, rules, col("usedb")))


def clean_text(text: Column | str, rules: RuleSet) -> Column:
    """Clean a chunk's text for archiving and scanning.

    Trims trailing whitespace, then applies each of the row's replacements to the output of the
    previous one. If none matches the raw chunk, none can match later, so they are all skipped.
    """
    trimmed = trim_end(text)
    if not (rules.filters or rules.joined):
        return trimmed
    replaced = aggregate(
        applicable_filters(rules),
        trimmed,
        lambda acc, rule: replace(acc, rule.find, rule.replacement),
    )
    keyword_regex = _build_keyword_regex(
        {rule.find[:MAX_KEYWORD_LENGTH] for rule in rules.filters}
    )
    may_change = rlike(text, lit(keyword_regex))
    if rules.joined:
        may_change |= array_size("own_rules.filters") > 0
    return when(may_change, replaced).otherwise(trimmed)


def applicable_match_rules(rules: RuleSet) -> Column:
    """Return the row's match rules in ascending ordinal order."""
    literal_rules = _nested_literal(
        entries.assign_ordinals(rules.matches), f"ARRAY<{MATCH_RULE_TYPE}>"
    )
    all_rules = _prepend_row_rules("matches.rule", literal_rules, rules)
    return F.filter(all_rules, lambda rule: _pattern_applies(rule, rules))


def traceback_ordinal(rules: RuleSet) -> Column:
    """Return the ordinal of the last applicable rule whose pattern has the traceback marker."""

    def is_applicable_traceback_rule(rule: Column) -> Column:
        return rule.pattern.contains(TRACEBACK_MARKER) & _pattern_applies(rule, rules)

    traceback_rules = [
        entry
        for entry in entries.assign_ordinals(rules.matches)
        if TRACEBACK_MARKER in entry["pattern"]
    ]
    candidates = _prepend_row_rules(
        "matches.rule",
        _nested_literal(traceback_rules, f"ARRAY<{MATCH_RULE_TYPE}>"),
        rules,
    )
    return array_max(F.filter(candidates, is_applicable_traceback_rule).ordinal)


def rule_matches(line: Column | str, rules: RuleSet) -> Column:
    """Return one struct for each applicable match rule that matches the line.

    `start` is the position of the rule's first match and `rule` holds its settings.
    """
    return _RuleMatcher(rules, "matches", MATCH_RULE_TYPE).in_line(line)


def rule_matches_of_each(lines: Column, rules: RuleSet) -> Column:
    """Apply `rule_matches` to each element of an array of lines."""
    return _RuleMatcher(rules, "matches", MATCH_RULE_TYPE).in_each(lines)


def leftmost_rule(matches: Column) -> Column:
    """Return the rule in `rule_matches` with the leftmost match. Ties go to the highest ordinal."""
    return array_min(matches).rule


def first_listed_rule(matches: Column) -> Column:
    """Return the rule in `rule_matches` with the lowest ordinal, regardless of match position."""
    return array_min(matches.rule)


def matching_ignore_rules(line: Column | str, rules: RuleSet) -> Column:
    """Return applicable ignore rules that match the line, as structs with `pattern` and `scope`."""
    return _RuleMatcher(rules, "ignores", IGNORE_RULE_TYPE).in_line(line).rule


def is_ignored(line: Column | str, rules: RuleSet) -> Column:
    """Return whether any applicable ignore rule matches the line."""
    return size(matching_ignore_rules(line, rules)) > 0


def are_ignored(lines: Column, rules: RuleSet) -> Column:
    """Apply `is_ignored` to each element of an array of lines."""
    matches_per_line = _RuleMatcher(rules, "ignores", IGNORE_RULE_TYPE).in_each(lines)
    return transform(matches_per_line, lambda matches: size(matches) > 0)


def matched_text(line: Column | str, rule: Column) -> Column:
    """Return the text of the line's first match for a rule from that line's `rule_matches`."""
    return coalesce(
        rule.matched, call_function("regexp_extract", line, rule.regex, lit(0))
    )


class _RuleMatcher:
    """Finds the applicable rules of one `kind` that match a line, in the `rule_matches` format."""

    def __init__(self, rules: RuleSet, kind: str, schema: str):
        self._rules = rules
        self._kind = kind
        self._schema = schema
        rule_entries = entries.assign_ordinals(getattr(rules, kind))
        self._plain = _index_by_keyword(
            [entry for entry in rule_entries if entry["regex"]]
        )
        self._deep = _index_by_keyword(
            [entry for entry in rule_entries if not entry["regex"]]
        )
        self._needs_python = bool(
            self._deep or (rules.joined and rules.joined.any_deep)
        )

    def in_line(self, line: Column | str) -> Column:
        return (
            self.in_each(array(line))[0] if self._needs_python else self._in_jvm(line)
        )

    def in_each(self, lines: Column) -> Column:
        if not self._needs_python:
            return transform(lines, self._in_jvm)

        def to_match(result: Column, rule: Column) -> Column:
            return _match_struct(result.start, rule.withField("matched", result.text))

        def match_lines(udf_results: Column, deep_rules: Column) -> Column:
            def match_line(line: Column, line_results: Column) -> Column:
                deep_matches = F.filter(
                    zip_with(line_results, deep_rules, to_match),
                    lambda match: match.start > 0,
                )
                return concat(self._in_jvm(line), coalesce(deep_matches, array()))

            return zip_with(lines, udf_results, match_line)

        # Spark cannot call a Python UDF inside a lambda or on the result of nested lambdas, so
        # select candidate rules from the concatenated text and evaluate all lines in one call.
        candidates = self._deep_candidates(array_join(lines, "\n"))
        udf_results = deep.find_first_matches(lines, candidates.pattern)
        return zip_with(array(udf_results), array(candidates), match_lines)[0]

    def _in_jvm(self, line: Column | str) -> Column:
        def evaluate_rule(rule: Column) -> Column:
            return _match_struct(regexp_instr(line, rule.regex), rule)

        def find_matches(candidates: Column) -> Column:
            return F.filter(
                transform(candidates, evaluate_rule), lambda match: match.start > 0
            )

        def is_applicable_match(match: Column) -> Column:
            return (match.start > 0) & self._applies(match.rule)

        has_keyword, keyword_rules = self._named_in(line, self._plain)
        matches = when(has_keyword, find_matches(keyword_rules)).otherwise(array())
        if any_line_rules := self._plain.get(ANY_LINE):
            starts = array(
                *(regexp_instr(line, lit(entry["regex"])) for entry in any_line_rules)
            )
            results = zip_with(
                starts,
                _nested_literal(any_line_rules, f"ARRAY<{self._schema}>"),
                _match_struct,
            )
            matches = array_union(matches, F.filter(results, is_applicable_match))
        if self._rules.joined:
            matches = concat(matches, find_matches(self._own_named_in(line)))
        return matches

    def _deep_candidates(self, line: Column | str) -> Column:
        has_keyword, keyword_rules = self._named_in(line, self._deep)
        any_line_rules = _nested_literal(
            self._deep.get(ANY_LINE, []), f"ARRAY<{self._schema}>"
        )
        base_rules = F.filter(any_line_rules, self._applies)
        literal_rules = when(
            has_keyword, array_union(keyword_rules, base_rules)
        ).otherwise(base_rules)
        if not self._rules.joined:
            return literal_rules

        def is_candidate(entry: Column) -> Column:
            is_deep = entry.rule.regex.isNull() & self._applies(entry.rule)
            return is_deep & rlike(entries.fold_case(line), entry.finder)

        row_rules = F.filter(col("own_rules")[self._kind], is_candidate).rule
        return concat(literal_rules, coalesce(row_rules, array()))

    def _named_in(
        self, line: Column | str, index: dict[str, list[dict]]
    ) -> tuple[Column, Column]:
        """Return whether the line contains indexed keywords, and the applicable rules for them."""
        by_keyword = {
            keyword: rule_entries
            for keyword, rule_entries in index.items()
            if keyword != ANY_LINE
        }
        keyword_regex = lit(_build_keyword_regex(by_keyword))
        folded_line = entries.fold_case(line)
        rule_map = _nested_literal(by_keyword, f"MAP<STRING, ARRAY<{self._schema}>>")
        line_keywords = regexp_extract_all(folded_line, keyword_regex, 1)
        candidates = array_distinct(
            flatten(transform(line_keywords, lambda keyword: rule_map[keyword]))
        )
        return rlike(folded_line, keyword_regex), F.filter(candidates, self._applies)

    def _own_named_in(self, line: Column | str) -> Column:
        """Return the applicable row-level JVM rules whose keyword occurs in the line."""
        row_rules = col("own_rules")[self._kind]

        def filter_by_keyword(folded_line: Column) -> Column:
            return F.filter(
                row_rules, lambda entry: exists(entry.keywords, folded_line.contains)
            ).rule

        def is_applicable_jvm_rule(rule: Column) -> Column:
            return rule.regex.isNotNull() & self._applies(rule)

        candidates = F.filter(
            transform(array(entries.fold_case(line)), filter_by_keyword)[0],
            is_applicable_jvm_rule,
        )
        return when(array_size(row_rules) > 0, candidates).otherwise(array())

    def _applies(self, rule: Column) -> Column:
        return _pattern_applies(rule, self._rules)


def _match_struct(start: Column, rule: Column) -> Column:
    return struct(
        start.alias("start"), (-rule.ordinal).alias("tie_break"), rule.alias("rule")
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal. The optimizer constant-folds the JSON parsing."""
    return from_json(lit(json.dumps(value)), schema)


def _prepend_row_rules(field: str, literal_rules: Column, rules: RuleSet) -> Column:
    """Prepend any row-level rules of one kind to the rules embedded in the plan."""
    return (
        coalesce(concat(f"own_rules.{field}", literal_rules), literal_rules)
        if rules.joined
        else literal_rules
    )


def _applies(rule: Column, rules: RuleSet, catalog_in_use: Column) -> Column:
    in_scope = (rule.scope == GLOBAL_SCOPE) | (find_in_set(rule.scope, "execname") > 0)
    if not rules.per_log:
        return in_scope
    matches_config = rule.config_id == col("config_id")
    return (
        when(rule.config_id.isNull(), catalog_in_use).otherwise(matches_config)
        & in_scope
    )


def _pattern_applies(rule: Column, rules: RuleSet) -> Column:
    if not rules.per_log:
        return _applies(rule, rules, lit(True))
    overridden = col("config_id").isin(sorted(rules.overriding_configs))
    if rules.joined:
        overridden |= col("own_rules.override")
    return col("usedb") & _applies(rule, rules, ~overridden.eqNullSafe(True))


def _index_by_keyword(rule_entries: list[dict]) -> dict[str, list[dict]]:
    """Index rules by case-folded keyword.

    The keyword regex captures one keyword per position, so a keyword that has another as a prefix
    is indexed under the shorter one.
    """
    keywords_per_rule = [entries.case_folded_keywords(entry) for entry in rule_entries]
    all_keywords = {
        keyword for keywords in keywords_per_rule for keyword in keywords
    } - {ANY_LINE}

    def get_index_key(keyword: str) -> str:
        prefixes = (keyword[:length] for length in range(len(keyword) + 1))
        return next(filter(all_keywords.__contains__, prefixes), ANY_LINE)

    index = defaultdict(list)
    for entry, keywords in zip(rule_entries, keywords_per_rule):
        for keyword in sorted(set(map(get_index_key, keywords))):
            index[keyword].append(entry)
    return index


def _build_keyword_regex(keywords: Collection[str]) -> str:
    """Build a regex that captures every occurrence of the keywords, including overlapping ones.

    It consumes one character per match and checks the first few characters against character
    classes, which rejects most positions before the alternation is evaluated. Java lookbehind is
    unreliable for non-BMP characters, so this optimization is skipped if a keyword starts with one.
    """
    if not keywords:
        return "^((?!))"
    keyword_lookahead = f"(?=({_build_trie_regex(keywords)}))"
    if any(ord(keyword[0]) > 0xFFFF for keyword in keywords):
        return keyword_lookahead
    first_class, *next_classes = (
        "["
        + "".join(sorted({re.escape(keyword[position]) for keyword in keywords}))
        + "]"
        for position in range(min(MIN_KEYWORD_LENGTH, *map(len, keywords)))
    )
    return f"(?s){first_class}(?={''.join(next_classes)})(?<={keyword_lookahead}.)"


def _build_trie_regex(keywords: Collection[str]) -> str:
    if "" in keywords:
        return ""
    suffixes_by_char = defaultdict(list)
    for keyword in sorted(keywords):
        suffixes_by_char[keyword[0]].append(keyword[1:])
    branches = [
        re.escape(char) + _build_trie_regex(suffixes)
        for char, suffixes in suffixes_by_char.items()
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)
