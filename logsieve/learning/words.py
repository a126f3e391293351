"""Word features. Numbers and punctuation are excluded because they vary between messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    concat_ws,
    lit,
    regexp_extract_all,
    zip_with,
)


def words(text: Column | str) -> Column:
    """Tokenize the text into runs of Unicode letters."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def word_bigrams(tokens: Column) -> Column:
    """Return the bigrams of `tokens`, padded with start (`^`) and end (`$`) markers."""
    left = array_prepend(tokens, "^")
    right = array_append(tokens, "$")
    return zip_with(left, right, lambda first, second: concat_ws(" ", first, second))
