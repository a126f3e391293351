"""Data model for scan rules: an immutable snapshot that is taken once and shared by every step."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from logsieve.schemas import ERROR, INLINE_RULE_ID

GLOBAL_SCOPE = "global"

# Substrings identifying a traceback (in a pattern or first line) and a stack frame (in later lines).
TRACEBACK_MARKER = "Traceback"
FRAME_MARKER = "File"


@dataclass(frozen=True, kw_only=True)
class Rule:
    """Base rule, optionally scoped to one executable and to the logs of one inline config."""

    scope: str = GLOBAL_SCOPE
    config_id: int | None = None


@dataclass(frozen=True)
class MatchRule(Rule):
    """Starts a message at each line that matches `pattern`.

    The message spans `number_of_lines` lines, or is just the matched text if `only_matched` is set.
    `number_of_lines=0` captures exactly the full matching line, regardless of other settings.
    """

    pattern: str
    rule_id: int = INLINE_RULE_ID
    lvl: int = ERROR
    number_of_lines: int = 1
    only_matched: bool = False


@dataclass(frozen=True)
class IgnoreRule(Rule):
    """Prevents lines that match `pattern` from starting a message."""

    pattern: str


@dataclass(frozen=True)
class FilterRule(Rule):
    """Replaces a literal string in every chunk before it is archived or scanned."""

    find: str
    replacement: str = ""
    seq: int | None = None


@dataclass(frozen=True)
class JoinedRules:
    """Inline rule sets as a `table` of `config_id` and `own_rules`, to be joined to their logs.

    `malformed` holds the `config_id` and `pattern` of each skipped rule. `any_deep` indicates
    whether any rule requires the matcher in `rules.deep`.
    """

    table: DataFrame
    malformed: DataFrame
    any_deep: bool


@dataclass(frozen=True)
class RuleSet:
    """Valid rules in evaluation order. A match rule's index in `matches` is its ordinal.

    `override` is set on inline rules that replace the catalog's match and ignore rules.
    `overriding_configs` is None unless rules are selected per log (see `with_configs`).
    `malformed` lists the enabled rules that were skipped because they do not compile.
    `joined` supplies additional per-log rules, which take precedence (see `rules.joined`).
    """

    matches: tuple[MatchRule, ...] = ()
    ignores: tuple[IgnoreRule, ...] = ()
    filters: tuple[FilterRule, ...] = ()
    override: bool = False
    overriding_configs: frozenset[int] | None = None
    malformed: tuple[str, ...] = ()
    joined: JoinedRules | None = None

    @property
    def per_log(self) -> bool:
        """Whether chunks must include their log's `config_id` and `usedb` columns."""
        return self.overriding_configs is not None

    def chosen_per_log(self) -> "RuleSet":
        """Return a rule set that respects each log's `usedb`, even without inline configs."""
        return self if self.per_log else self.with_configs({})

    def with_inline(self, inline: "RuleSet") -> "RuleSet":
        """Prepend inline rules to this rule set for every log in the scan."""
        return replace(
            self,
            matches=inline.matches + (() if inline.override else self.matches),
            ignores=inline.ignores + (() if inline.override else self.ignores),
            filters=inline.filters + self.filters,
            malformed=inline.malformed + self.malformed,
        )

    def with_configs(
        self, configs: Mapping[int, "RuleSet"], allow_override: bool = True
    ) -> "RuleSet":
        """Prepend each inline config's rules, scoped to the logs that use that config."""

        def bind_config_ids(kind: str) -> tuple:
            return tuple(
                replace(rule, config_id=config_id)
                for config_id, config in configs.items()
                for rule in getattr(config, kind)
            )

        malformed = tuple(
            description
            for config in configs.values()
            for description in config.malformed
        )
        inline = RuleSet(
            bind_config_ids("matches"),
            bind_config_ids("ignores"),
            bind_config_ids("filters"),
            malformed=malformed,
        )
        overriding_ids = (
            key for key, config in configs.items() if config.override and allow_override
        )
        return replace(
            self.with_inline(inline), overriding_configs=frozenset(overriding_ids)
        )
