"""Shingle sets, MinHash signatures and exact set overlaps for a batch of texts.

Signatures come from one-permutation hashing (Li, Owen and Zhang, 2012) with the densification of
Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logsieve.llm.arrays import (
    distinct_pairs,
    parent_indices,
    concat_ranges,
    mix_bits,
    start_offsets,
)
from logsieve.llm.words import Words, hash_strings

PARITY_WORDS = 8
_EMPTY = np.uint64(2**64 - 1)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text as flat arrays, with per-text counts in `sizes`.

    Within a batch, two shingles have the same code if and only if they have the same words. Hashes
    are stable across batches.
    """

    sizes: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build `width`-word shingles. A shorter text yields one, or none if it has no words."""
        words = Words.between_spaces(texts)
        pad_id = len(words.vocabulary)
        word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
        padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
        ids = np.insert(words.ids, np.repeat(np.cumsum(words.lengths), padding), pad_id)
        lengths = words.lengths + padding
        counts = np.maximum(lengths - width + 1, 0)
        starts = concat_ranges(start_offsets(lengths), counts)

        codes, hashes = ids[starts], word_hashes
        for offset in range(1, width):
            extended = codes * np.int64(pad_id + 1) + ids[starts + offset]
            encoded = pa.array(extended).dictionary_encode()
            prefix_codes, last_word_ids = np.divmod(
                encoded.dictionary.to_numpy(), pad_id + 1
            )
            codes = encoded.indices.to_numpy()
            hashes = mix_bits(
                hashes[prefix_codes] * _GOLDEN_GAMMA + word_hashes[last_word_ids]
            )
        rows, codes = distinct_pairs(parent_indices(counts), codes)
        return cls(np.bincount(rows, minlength=len(texts)), codes, hashes[codes])

    def cells(self, num_cells: int) -> np.ndarray:
        """Return each shingle's cell index: its hash modulo `num_cells`."""
        return (self.hashes % np.uint64(num_cells)).astype(np.int64)

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return the minimum hash per bin. The collision probability equals the Jaccard index."""
        cells = parent_indices(self.sizes) * num_bins + self.cells(num_bins)
        min_hashes = np.full(len(self.sizes) * num_bins, _EMPTY)
        np.minimum.at(min_hashes, cells, self.hashes)

        # Densify: fill each empty bin from the first non-empty one in its fixed random probe order.
        dense = min_hashes.copy()
        pending = np.flatnonzero(
            (min_hashes == _EMPTY) & np.repeat(self.sizes > 0, num_bins)
        )
        pending_bins = pending % num_bins
        for probe_offsets in _probe_hops(num_bins):
            if not len(pending):
                break
            probed = dense[pending] = min_hashes[pending + probe_offsets[pending_bins]]
            unfilled = np.flatnonzero(probed == _EMPTY)
            pending = pending[unfilled]
            pending_bins = pending_bins[unfilled]
        return dense.reshape(-1, num_bins)

    def buckets(self, bands: int, band_size: int) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashing the band's index and values."""
        banded = self.signatures(bands * band_size).reshape(-1, bands, band_size)
        keys = np.arange(bands, dtype=np.uint64)
        for i in range(band_size):
            keys = mix_bits(keys * _GOLDEN_GAMMA + banded[:, :, i])
        return keys.view(np.int64)

    def parities(self) -> np.ndarray:
        """Return a parity bitmap for each set, in which every shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
        difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
        """
        num_bits = 64 * PARITY_WORDS
        bit_indices = (self.hashes >> np.uint64(32)).astype(np.int64) % num_bits
        cells = parent_indices(self.sizes) * num_bits + bit_indices
        flips = np.bincount(cells, minlength=len(self.sizes) * num_bits).astype(
            np.uint8
        )
        return np.packbits(flips & 1).view(np.int64).reshape(-1, PARITY_WORDS)


def overlaps(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes of the shingle sets for each pair of texts.

    Each distinct text is shingled once, even if it appears in many pairs, as a bucket's hub does.
    """
    texts = pa.concat_arrays([left, right]).dictionary_encode(null_encoding="encode")
    sets = ShingleSets.of(texts.dictionary, width)
    text_indices = texts.indices.to_numpy()
    sizes = sets.sizes[text_indices]
    codes = sets.codes[concat_ranges(start_offsets(sets.sizes)[text_indices], sizes)]
    pair_indices, _ = distinct_pairs(parent_indices(sizes) % len(left), codes)
    union_sizes = np.bincount(pair_indices, minlength=len(left))
    return sizes[: len(left)] + sizes[len(left) :] - union_sizes, union_sizes


def _probe_hops(num_bins: int) -> np.ndarray:
    """Return probe offsets, indexed by attempt and bin. Each bin probes every bin once."""
    hashes = mix_bits(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    return np.argsort(hashes, axis=1).T - np.arange(num_bins)
