"""Pieces contain exactly the tokenizer's IDs, and packed sequences respect all capacity limits."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from logsieve.llm import queries
from logsieve.llm.encoders import BYTE_LEVEL_FILE
from logsieve.llm.packing import Capacity, assemble_sequences, best_fit, pack_pieces
from logsieve.llm.tokenizing import tokenize_into_pieces
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpus import documents, make_documents, make_edge_case_rows


def get_tokenizer_path(name: str = BYTE_LEVEL_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(
    rows: list[dict], tokenizer_path: str, max_tokens: int
) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for row in rows:
        ids = [
            *tokenizer.encode(row.get("text") or "", add_special_tokens=False).ids,
            0,
        ]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            start = max(end - max_tokens, 0)
            metadata = {
                "doc_id": row.get("doc_id"),
                "piece": piece_index,
                "start": start,
            }
            pieces.append(
                {
                    **metadata,
                    "length": end - start,
                    "ids": np.uint32(ids[start:end]).tobytes(),
                }
            )
    return pieces


def assert_contiguous_offsets(packed) -> None:
    sorted_pieces = packed.sort_values(["offset", "length"])
    expected_offsets = (
        sorted_pieces.groupby("sequence_id").length.cumsum() - sorted_pieces.length
    )
    assert (expected_offsets == sorted_pieces["offset"]).all()


@pytest.mark.parametrize("name", [BYTE_LEVEL_FILE, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "　",
        "\x1c",
        "it",
        "'s",
        "é",
        "漢",
        "7",
    ]
    parts += ["...", "<|endoftext|>", "\U0001f4a5"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    rows = make_documents(texts) + make_edge_case_rows()
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(name), piece_tokens=16
    )
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        expected_pieces(rows, get_tokenizer_path(name), 16)
    )


def test_fit_rules_choose_tightest_or_best_aligned_bin():
    lengths = np.array([7, 6, 3])
    assert best_fit(lengths, Capacity(10))[0].tolist() == [0, 1, 0]
    assert best_fit(lengths, Capacity(10, rule="dot"))[0].tolist() == [0, 1, 1]
    assert best_fit(lengths, Capacity(10, attention=50))[0].tolist() == [0, 1, 1]
    assert best_fit(lengths, Capacity(10, documents=1))[0].tolist() == [0, 1, 2]


def test_best_fit_matches_brute_force_and_weights_add_no_sequences():
    rng = random.Random(3)
    lengths = sorted(int(rng.lognormvariate(6, 1)) % 2048 + 1 for _ in range(1500))[
        ::-1
    ]
    capacity = Capacity()
    bins = {}
    expected_bin_ids = []
    for piece_index, length in enumerate(lengths):
        demand = np.array([length, 1, length**2])
        residuals = {
            bin_id: (available - demand) / capacity.limits
            for bin_id, available in bins.items()
        }
        norms = [
            (capacity.weights @ residual**2, n)
            for n, residual in residuals.items()
            if residual.min() >= 0
        ]
        _, bin_id = min(norms, default=(0, piece_index))
        bins[bin_id] = bins.get(bin_id, capacity.limits) - demand
        expected_bin_ids.append(bin_id)
    assert best_fit(np.array(lengths), capacity)[0].tolist() == expected_bin_ids
    token_only_bin_ids, _ = best_fit(np.array(lengths), Capacity(weights=(1, 0, 0)))
    assert (token_only_bin_ids != expected_bin_ids).mean() > 0.01 and len(bins) <= len(
        set(token_only_bin_ids)
    )


def test_default_capacity_limits_only_tokens():
    assert set(best_fit(np.ones(2048, int), Capacity())[0]) == {0}


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_all_capacity_limits_hold_across_pools(spark, rule):
    rng = random.Random(2)
    rows = [{"length": rng.choice([1, 1, rng.randint(1, 100)])} for _ in range(3000)]
    pieces_df = frame(
        spark, [*rows, {"length": 150}, {}], "length INT, row STRING, offset STRING"
    )
    capacity = Capacity(100, 6, 4000, rule, weights=(1, 1, 1))
    packed = pack_pieces(pieces_df, capacity, pool_pieces=500).fillna(0).toPandas()
    assert len(packed) == 3002
    assert_contiguous_offsets(packed)
    for _, lengths in packed.groupby("sequence_id").length:
        within_limits = (
            lengths.sum() <= 100 and len(lengths) <= 6 and (lengths**2).sum() <= 4000
        )
        assert within_limits or len(lengths) == 1


def test_sequences_decode_to_original_documents(spark):
    texts = ["Hello world, again and again", None, "Bye"]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, make_documents(texts)))
    )
    (sequence,) = assemble_sequences(packed_df).collect()
    parts = np.split(
        np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
    )
    decoded = [
        Tokenizer.from_file(get_tokenizer_path()).decode(part[:-1].tolist())
        for part in parts
    ]
    assert decoded == [texts[doc_id] or "" for doc_id in sequence.doc_ids]


def test_empty_table(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).count() == 0


def test_sample_corpus_is_packed_with_minimal_padding(spark, corpus_folder, corpus_sql):
    packed = queries.packed_sequences(spark, corpus_folder).toPandas()
    rows = corpus_sql.table("documents").to_arrow_table().to_pylist()
    expected = collect_sorted_rows(expected_pieces(rows, get_tokenizer_path(), 2048))
    actual = sorted(row[:5] for row in packed.itertuples(index=False))
    assert actual == [(*row[:4], zlib.crc32(row[4])) for row in expected]
    assert_contiguous_offsets(packed)
    sequence_lengths = packed.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048
