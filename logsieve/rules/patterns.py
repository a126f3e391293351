"""Translate Perl-style rule patterns to the Java regex dialect used by Spark."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, try_reflect

from logsieve.rules.deep import matcher_of

# Case-insensitive, DOTALL, UNIX_LINES (a carriage return is ordinary text) and Unicode-aware.
_FLAGS = "(?isdU)"

MIN_KEYWORD_LENGTH = 3
MAX_KEYWORD_LENGTH = 16

# Call depth limit for Java's matcher. A typical thread stack fits several times this many calls.
_MAX_NESTED_CALLS = 1000

_TOKEN = re.compile(
    r"""
      (?P<escape>  \\(?:Q.*?(?:\\E|\Z) | [pPNxb]\{[^}]*\} | [pPc]. | x\w\w | u\w{4} | U\w{8}
                        | k<\w+> | 0[0-7]{0,2} | [0-3][0-7]{2} | \d\d? | .))
    | (?P<set>     \[(?:\^\]|\]|\^?(?!\]))(?:\\.|[^\]\\])*\])
    | (?P<comment> \(\?\#[^)]*\))
    | (?P<recall>  \(\?P=\w+\))
    | (?P<named>   \(\?P<\w+>)
    | (?P<group>   \((?:\?:|(?!\?)))
    | (?P<flags>   \(\?[a-zA-Z-]+\))
    | (?P<special> \((?:\?(?:\(\w+\) | [a-zA-Z-]+: | <?[=!] | <\w+> | >))?)
    | (?P<close>   \))
    | (?P<repeat>  [*+?] | \{(?:\d+|\d*,\d*)\})
    | (?P<bar>     \|)
    | (?P<meta>    [.^$\[\\])
    | (?P<char>    .)
    """,
    re.VERBOSE | re.DOTALL,
)

_JAVA_REPLACEMENTS = {r"\Z": r"\z", r"\v": r"\x0B", "{": r"\{"}
_JAVA_CHAR_CLASS_REPLACEMENTS = {
    **_JAVA_REPLACEMENTS,
    "{": "{",
    "[": r"\[",
    "&": r"\&",
    r"\b": r"\x08",
}
# Java's word boundary is Unicode-aware even when \w is not.
_ASCII_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"
_ASCII_REPLACEMENTS = {
    **_JAVA_REPLACEMENTS,
    r"\b": _ASCII_BOUNDARY,
    r"\B": f"(?!{_ASCII_BOUNDARY})",
}

_CHAR_CLASS_MEMBER = re.compile(r"\\U\w{8}|\\[0-7]{1,3}|\\.|.", re.DOTALL)
_BACK_REFERENCE = re.compile(r"\\[1-9]\d?")
_SINGLE_CHAR_ESCAPE = re.compile(r"\\(?:[dDsSwWafnrtvxuUNpP0]|[0-3][0-7]{2}|\W)")


class _PatternElement(NamedTuple):
    """A pattern element in Java syntax.

    `members` is its form inside a character class, if it matches exactly one character. `calls` is
    the estimated maximum call depth needed to match it.
    """

    text: str
    members: str | None = None
    calls: int = 1


class _RegexTranslator:
    """Translates a single pattern to Java syntax. Malformed patterns remain malformed."""

    def __init__(self, pattern: str):
        tokens = [
            token for token in _TOKEN.finditer(pattern) if token.lastgroup != "comment"
        ]
        self._tokens = iter(tokens)
        next_texts = [*(token[0] for token in tokens[1:]), ""]
        self._following = {token.end(): text for token, text in zip(tokens, next_texts)}
        # The `x` and `-s` flags change the meaning of whitespace and the dot.
        self._plain = not re.search(r"\(\?[a-zA-Z]*(?:x|-[a-zA-Z]*s)", pattern)
        self._spellings = (
            _ASCII_REPLACEMENTS
            if re.match(r"\(\?\w*a\w*\)", pattern)
            else _JAVA_REPLACEMENTS
        )
        self._has_conditions = any(token[0].startswith("(?(") for token in tokens)
        self._needs_captures = self._has_conditions or any(
            token.lastgroup == "recall" or _BACK_REFERENCE.fullmatch(token[0])
            for token in tokens
        )
        self._numbers: dict[str, int] = {}
        self._groups = 0
        branches, _ = self._branches(nested=False)
        self.text = _join_branches(branches)
        self.calls = _estimate_call_depth(branches)

    def _branches(self, nested: bool) -> tuple[list[list[_PatternElement]], str]:
        """Parse the current group and return its alternatives and closing parenthesis, if any."""
        branches: list[list[_PatternElement]] = [[]]
        for token in self._tokens:
            kind = token.lastgroup
            text = token[0]
            elements = branches[-1]
            if kind == "close" and nested:
                return branches, text
            if kind == "bar":
                branches.append([])
            elif kind in ("group", "named", "special"):
                elements.append(self._group(text))
            elif kind == "repeat":
                call_depth = _estimate_repeat_depth(elements, text) * (
                    self._following[token.end()] != "+"
                )
                elements.append(
                    _PatternElement(text.replace("{,", "{0,"), calls=call_depth)
                )
            else:
                elements.append(self._single(kind, text))
        return branches, ""

    def _single(self, kind: str, text: str) -> _PatternElement:
        if kind == "flags":
            return _PatternElement(_translate_flags(text))
        if kind == "recall" or _BACK_REFERENCE.fullmatch(text):
            name = text[4:-1] if kind == "recall" else text[1:]
            return _PatternElement(rf"\k<g{self._numbers.get(name, name)}>")
        if kind == "set":
            members = (
                _translate_token(member, _JAVA_CHAR_CLASS_REPLACEMENTS)
                for member in _CHAR_CLASS_MEMBER.findall(text[1:])
            )
            translated = "[" + "".join(members)
            return _PatternElement(translated, translated)
        translated = _translate_token(text, self._spellings)
        if kind == "char":
            return _PatternElement(translated, rf"\x{{{ord(text):x}}}")
        if text == ".":
            return _PatternElement(text, r"\s\S")
        return _PatternElement(
            translated, translated if _SINGLE_CHAR_ESCAPE.match(text) else None
        )

    def _group(self, opening: str) -> _PatternElement:
        is_capturing = opening == "(" or opening.startswith("(?P<")
        group_number = self._groups = self._groups + is_capturing
        if opening.startswith("(?P<"):
            self._numbers[opening[4:-1]] = group_number
        branches, closing = self._branches(nested=True)
        body = _join_branches(branches)
        call_depth = _estimate_call_depth(branches) + 4

        if opening.startswith("(?(") and len(branches) <= 2:
            # Java lacks conditionals, so each group ends with an empty group that records a match.
            marker = rf"\k<m{self._numbers.get(opening[3:-1], opening[3:-1])}>"
            then_branch = _join_branches(branches[:1])
            else_branch = _join_branches(branches[1:])
            return _PatternElement(
                f"(?:{marker}{then_branch}|(?!{marker}){else_branch}{closing}",
                calls=call_depth,
            )

        # Java recurses on each repetition of an alternation, but iterates over a character class.
        members = [
            branch[0].members if len(branch) == 1 else None for branch in branches
        ]
        is_plain_group = closing and (is_capturing or opening == "(?:")
        if all(members) and is_plain_group and self._plain:
            body = f"[{''.join(members)}]"
            if not (is_capturing and self._needs_captures):
                return _PatternElement(body, body)
        if is_capturing and self._has_conditions:
            body = f"(?:{body})(?<m{group_number}>)"
        opening = f"(?<g{group_number}>" if is_capturing else _translate_flags(opening)
        return _PatternElement(opening + body + closing, calls=call_depth)


def to_java(pattern: str) -> str:
    """Translate a pattern from Python to Java syntax and prepend the flags shared by all rules."""
    return _FLAGS + _RegexTranslator(pattern).text


def recurses(pattern: str) -> bool:
    """Check whether Java's matcher, which recurses on repeated groups, could overflow the stack."""
    # In a verbose pattern, whitespace or a comment may separate a group from its quantifier.
    verbose_gap = re.search(
        r"\(\?[a-zA-Z]*x[a-zA-Z-]*[:)].*\)[\s#]", pattern, re.DOTALL
    )
    return bool(verbose_gap) or _RegexTranslator(pattern).calls > _MAX_NESTED_CALLS


def _join_branches(branches: list[list[_PatternElement]]) -> str:
    return "|".join("".join(element.text for element in branch) for branch in branches)


def _estimate_call_depth(branches: list[list[_PatternElement]]) -> int:
    return max(sum(element.calls for element in branch) for branch in branches)


def _estimate_repeat_depth(elements: list[_PatternElement], quantifier: str) -> int:
    """Estimate call depth for repeating the last element. Java iterates only over single chars."""
    max_repeats = "1" if quantifier == "?" else quantifier[1:-1].rpartition(",")[2]
    if not elements or (elements[-1].members and not max_repeats):
        return 0
    return elements[-1].calls * int(max_repeats or _MAX_NESTED_CALLS)


def _translate_token(text: str, replacements: dict[str, str]) -> str:
    if re.fullmatch(r"\\[0-7]+", text):
        return rf"\x{{{int(text[1:], 8):x}}}"
    return (
        rf"\x{{{text[2:]}}}" if text.startswith(r"\U") else replacements.get(text, text)
    )


def _translate_flags(opening: str) -> str:
    """Translate any inline `a` and `u` flags in a group's opening token to Java syntax."""
    flags = re.fullmatch(r"\(\?([a-zA-Z]*)(?:-([a-zA-Z]+))?([:)])", opening)
    if not flags:
        return opening
    enabled, disabled, end = flags.groups("")
    disabled += "U" * ("a" in enabled)
    return f"(?{enabled.replace('a', '').replace('u', 'U')}{'-' * bool(disabled)}{disabled}{end}"


def malformed(spark: SparkSession, patterns: Iterable[str]) -> set[str]:
    """Return the patterns that fail to compile in Spark or, where needed, the fallback matcher."""
    distinct_patterns = sorted(set(patterns))
    if not distinct_patterns:
        return set()
    table = pa.table(
        {
            "pattern": distinct_patterns,
            "regex": [to_java(pattern) for pattern in distinct_patterns],
        }
    )
    results = (
        spark.createDataFrame(table)
        .select("pattern", ~compiles(col("regex")))
        .collect()
    )
    return {
        pattern
        for pattern, compile_failed in results
        if compile_failed or not is_stack_safe(pattern)
    }


def compiles(regex: Column) -> Column:
    """Check whether Spark can compile a regex produced by `to_java`."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), regex)
    return regex.isNotNull() & compiled.isNotNull()


def is_stack_safe(pattern: str) -> bool:
    """Check whether a pattern that compiles in Spark can also be run on lines of any length."""
    return not recurses(pattern) or matcher_of(pattern) is not None


def keywords(pattern: str, min_length: int = MIN_KEYWORD_LENGTH) -> list[str]:
    """Return literals such that every match contains at least one, or [] if none can be extracted.

    The scan prefilters lines on these keywords before evaluating the pattern, so anything that is
    not clearly a required literal is skipped.
    """
    if re.search(r"\(\?[a-zA-Z]*x", pattern):
        return []
    tokens = (
        token for token in _TOKEN.finditer(pattern) if token.lastgroup != "comment"
    )
    literals = _extract_required_literals(tokens)
    if min(map(len, literals)) < min_length:
        return []
    return sorted({literal[:MAX_KEYWORD_LENGTH] for literal in literals})


def _extract_required_literals(tokens: Iterator[re.Match]) -> list[str]:
    """Return the most selective literals of each alternative in the current group."""
    alternatives = [[[""]]]
    for token in tokens:
        kind, text, parts = token.lastgroup, token.group(), alternatives[-1]
        if kind == "close":
            break
        if kind == "bar":
            alternatives.append([[""]])
        elif _is_literal(kind, text):
            parts[-1][0] += text[-1]
        elif kind == "repeat":
            # A quantified element may be optional, so drop the last character or group.
            if parts[-1][0]:
                parts[-1][0] = parts[-1][0][:-1]
            else:
                del parts[-2:]
            parts += [[""], [""]]
        else:
            group_literals = (
                _extract_required_literals(tokens)
                if kind in ("group", "named", "special")
                else [""]
            )
            parts += [[""] if kind == "special" else group_literals, [""]]
    most_selective = (
        max(parts, key=lambda literals: min(map(len, literals)))
        for parts in alternatives
    )
    return [literal for literals in most_selective for literal in literals]


def _is_literal(kind: str, text: str) -> bool:
    is_escaped_symbol = kind == "escape" and len(text) == 2 and not text[1].isalnum()
    return (kind == "char" or is_escaped_symbol) and ord(text[-1]) <= 0xFFFF
