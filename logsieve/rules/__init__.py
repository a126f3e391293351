"""Data model, loading and pattern validation for match, ignore and filter rules."""

import sys

from pyspark import cloudpickle

from logsieve.rules.joined import with_inline_configs, with_joined_configs
from logsieve.rules.loading import (
    Catalog,
    inline_rules,
    load_filters,
    load_inline_configs,
)
from logsieve.rules.model import FilterRule, IgnoreRule, MatchRule, RuleSet

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Catalog",
    "FilterRule",
    "IgnoreRule",
    "MatchRule",
    "RuleSet",
    "inline_rules",
    "load_filters",
    "load_inline_configs",
    "with_inline_configs",
    "with_joined_configs",
]
