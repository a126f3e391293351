"""Feature extraction for the quality classifier's two disjoint views: content and metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsieve.llm.arrays import (
    distinct_pairs,
    from_binaries,
    parent_indices,
    start_offsets,
)
from logsieve.llm.words import Words, hash_strings

_WORD_BUCKETS = 48
_SUFFIX_BUCKETS = 48
_FIELD_BUCKETS = 32
# Uppercase letters, digits, spaces and tabs, newlines, prose punctuation, and other ASCII symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)

NUM_CONTENT_FEATURES = _WORD_BUCKETS + _SUFFIX_BUCKETS + 4
NUM_METADATA_FEATURES = _FIELD_BUCKETS + len(_BYTE_CLASSES) + 3


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Extract hashed word and suffix frequencies, repetition ratios and log word count."""
    words = Words.between_spaces(texts)
    row_indices, num_docs = words.rows(), len(texts)
    doc_lengths = np.maximum(words.lengths, 1)
    doc_word_pairs, term_counts = np.unique(
        row_indices << 32 | words.ids, return_counts=True
    )
    doc_indices = doc_word_pairs >> 32
    word_ids = doc_word_pairs & 0xFFFFFFFF

    def compute_hashed_frequencies(strings: pa.Array, num_buckets: int) -> np.ndarray:
        encoded = strings.dictionary_encode()
        bucket_ids = _hash_to_buckets(encoded.dictionary, num_buckets)[
            encoded.indices.to_numpy()
        ]
        counts = np.bincount(
            doc_indices * num_buckets + bucket_ids[word_ids],
            term_counts,
            num_docs * num_buckets,
        )
        return np.sqrt(counts.reshape(num_docs, num_buckets) / doc_lengths[:, None])

    max_term_counts = np.zeros(num_docs, np.int64)
    np.maximum.at(max_term_counts, doc_indices, term_counts)
    next_word_ids = np.roll(words.ids, -1).astype(np.int64)
    next_word_ids[np.cumsum(words.lengths)[words.lengths > 0] - 1] = len(
        words.vocabulary
    )
    bigram_ids = (
        pa.array(next_word_ids << 32 | words.ids).dictionary_encode().indices.to_numpy()
    )
    return np.column_stack(
        [
            compute_hashed_frequencies(words.vocabulary, _WORD_BUCKETS),
            compute_hashed_frequencies(
                pc.utf8_slice_codeunits(words.vocabulary, -1), _SUFFIX_BUCKETS
            ),
            np.bincount(doc_indices, minlength=num_docs) / doc_lengths,
            np.bincount(distinct_pairs(row_indices, bigram_ids)[0], minlength=num_docs)
            / doc_lengths,
            (max_term_counts - 1) / doc_lengths,
            np.log(doc_lengths),
        ]
    ).astype(np.float32)


def extract_metadata_features(
    texts: pa.Array, fields: Sequence[pa.Array]
) -> np.ndarray:
    """Extract crawl metadata and byte-level features, without tokenizing the text.

    Features are the hashed `fields` (such as source and language), size, compression ratio, and the
    fractions of uppercase letters, digits, spaces, newlines, punctuation and symbols.
    """
    data, sizes = from_binaries(texts)
    num_docs = len(texts)
    doc_lengths = np.maximum(sizes, 1)
    field_features = np.zeros((num_docs, _FIELD_BUCKETS))
    for index, field in enumerate(fields):
        prefixed_values = pc.binary_join_element_wise(
            str(index), field.fill_null(""), "="
        )
        field_features[
            np.arange(num_docs), _hash_to_buckets(prefixed_values, _FIELD_BUCKETS)
        ] = 1

    byte_to_class = np.zeros(256, np.uint8)
    for index, class_bytes in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(class_bytes)] = index
    num_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        parent_indices(sizes) * num_classes + byte_to_class[data],
        minlength=num_docs * num_classes,
    )
    codec = pa.Codec("zstd", 1)
    compressed_sizes = [
        codec.compress(doc).size for doc in np.split(data, start_offsets(sizes)[1:])
    ]
    return np.column_stack(
        [
            field_features,
            np.sqrt(
                class_counts.reshape(num_docs, num_classes)[:, 1:]
                / doc_lengths[:, None]
            ),
            np.log(doc_lengths),
            doc_lengths**-0.5,
            np.log(compressed_sizes / doc_lengths),
        ]
    ).astype(np.float32)


def _hash_to_buckets(strings: pa.Array, num_buckets: int) -> np.ndarray:
    return (hash_strings(strings) % np.uint64(num_buckets)).astype(np.int64)
