"""Splits a batch of texts into words, dictionary-encoded against a per-batch vocabulary.

Anything that depends only on a word's spelling can then be computed once per distinct word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logsieve.llm.arrays import (
    list_lengths,
    parent_indices,
    concat_ranges,
    start_offsets,
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: `ids` holds all word ids in order, and `lengths` each text's word count."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace. A null text has no words."""
        return cls._of_lists(
            pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of Unicode letters, including their combining marks."""
        tokens = cls.between_spaces(texts)
        letter_runs = pc.replace_substring_regex(
            tokens.vocabulary, r"^\pM+|[^\pL\pM]\PL*", " "
        )
        parts = cls.between_spaces(pc.utf8_lower(letter_runs))
        counts = parts.lengths[tokens.ids]
        ids = parts.ids[concat_ranges(start_offsets(parts.lengths)[tokens.ids], counts)]
        return cls(
            parts.vocabulary, ids, tokens.sum_per_text(parts.lengths).astype(np.int64)
        )

    @classmethod
    def _of_lists(cls, word_lists: pa.Array) -> "Words":
        words = word_lists.flatten()
        lengths = list_lengths(word_lists)
        empty = pc.binary_length(words).to_numpy() == 0
        if empty.any():
            lengths = lengths - np.bincount(
                parent_indices(lengths)[empty], minlength=len(lengths)
            )
            words = words.filter(~empty)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.lengths)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by vocabulary id, over the words of each text."""
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        starts = start_offsets(self.lengths)[non_empty]
        sums[non_empty] = np.add.reduceat(values[self.ids], starts, dtype=np.float64)
        return sums

    def ended_by(self, marker: str) -> "Words":
        """Append an end marker to every text. The marker must not be in the vocabulary."""
        vocabulary = pa.concat_arrays([self.vocabulary, pa.array([marker])])
        ids = np.insert(self.ids, np.cumsum(self.lengths), len(self.vocabulary))
        return Words(vocabulary, ids, self.lengths + 1)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lookup_indices(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each string's index in the duplicate-free `vocabulary`, or -1 if absent.

    The hash table is built from the batch's strings, which are far fewer than a model's.
    """
    encoded = strings.dictionary_encode()
    matches = pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    indices = np.full(len(encoded.dictionary), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices[encoded.indices.to_numpy()]
