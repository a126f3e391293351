"""Tests tokenizer alignment against a token-by-token reference that encodes one text at a time."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logsieve.llm import queries
from logsieve.llm.alignment import align_tokenizers, find_shared_boundaries
from logsieve.llm.encoders import BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
)


def get_tokenizer_path(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


class BruteForceAligner:
    def __init__(self):
        self.a = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=get_tokenizer_path(SENTENCE_PIECE_FILE)
        )
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        non_printable = [byte for byte in range(256) if byte not in printable]
        self.byte_of = {chr(byte): byte for byte in printable}
        self.byte_of |= {chr(256 + n): byte for n, byte in enumerate(non_printable)}

    def a_bytes(self, token_id: int) -> bytes:
        return bytes(self.byte_of[symbol] for symbol in self.a.id_to_token(token_id))

    def b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        ids = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(
            text
        )
        token_bytes = list(map(self.a_bytes, ids[0])), list(map(self.b_bytes, ids[1]))
        if any(b"".join(side) != (" " + text).encode() for side in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = ([[]], [[]])
        for side, side_ids, side_ends in zip(groups_by_side, ids, end_offsets):
            for token_id, end in zip(side_ids, side_ends):
                side[-1].append(token_id)
                if end in shared_boundaries:
                    side.append([])
        return list(zip(*groups_by_side))[:-1]

    def summaries(self, rows: list[dict]) -> list[dict]:
        groups_by_row = [self.groups(row.get("text")) for row in rows]
        link_counts = Counter(
            (a[-1], b[-1]) for groups in groups_by_row for a, b in groups
        )
        max_counts = defaultdict(int)
        for (_, b_id), count in link_counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        return [
            {
                "doc_id": row.get("doc_id"),
                "n_a": sum(len(a) for a, _ in groups),
                "n_b": sum(len(b) for _, b in groups),
                "n_groups": len(groups),
                "n_links": len(groups),
                "n_best": sum(
                    link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups
                ),
                "count_sum": sum(link_counts[a[-1], b[-1]] for a, b in groups),
                "groups": ";".join(
                    "|".join(",".join(map(str, s)) for s in g) for g in groups
                ),
            }
            for row, groups in zip(rows, groups_by_row)
        ]


@pytest.fixture(scope="module")
def brute_force() -> BruteForceAligner:
    return BruteForceAligner()


@given(st.lists(st.lists(st.sampled_from(["", "a", "a", "b", "b", "ab"]), max_size=60)))
def test_divide_and_conquer_finds_all_shared_boundaries(texts):
    """Each text has one entry per byte, naming the tokenizers with a token that ends there."""
    texts = [[*text, "ab"] if text else [] for text in texts]
    labels = [label for text in texts for label in text]
    a_ends, b_ends = (
        np.flatnonzero([side in label for label in labels]) + 1 for side in "ab"
    )
    a_counts = np.array([sum("a" in label for label in text) for text in texts], int)
    for side, is_shared in zip("ab", find_shared_boundaries(a_ends, b_ends, a_counts)):
        assert is_shared.tolist() == [
            label == "ab" for label in labels if side in label
        ]


def test_summaries_and_groups_match_brute_force_on_edge_cases(spark, brute_force):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "   ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "it",
        "'s",
        "é",
        "漢",
        "7",
        ".",
        ",",
        ");",
    ]
    parts += [
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "\U0001f4a5",
        "\x00",
        "\xad",
        "ﬁ",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    rows = make_documents([*texts, "a ▁ b", "▁"]) + make_edge_case_rows()
    alignment = align_tokenizers(documents(spark, rows))
    summaries = alignment.summaries()
    assert collect_sorted_rows(summaries) == collect_sorted_rows(
        brute_force.summaries(rows)
    )
    assert "Exchange" not in get_physical_plan(summaries)

    expected = []
    for row in rows:
        end = -1
        for group_index, (a, b) in enumerate(brute_force.groups(row.get("text"))):
            start = max(end, 0)
            end = end + sum(len(brute_force.a_bytes(token)) for token in a)
            expected.append(
                dict(enumerate([row.get("doc_id"), group_index, start, end, a, b]))
            )
    assert collect_sorted_rows(alignment.groups()) == collect_sorted_rows(expected)


def test_tied_links_are_all_marked_best(spark):
    """With the tokenizers swapped, both characters' pieces link to the same final byte token."""
    paths = get_tokenizer_path(SENTENCE_PIECE_FILE), get_tokenizer_path(BYTE_LEVEL_FILE)
    alignment = align_tokenizers(documents(spark, make_documents(["ж", "ζ"])), *paths)
    flags_by_token = (
        alignment.link_counts().groupBy("b_id").agg(collect_list("is_best"))
    )
    assert [True, True] in [flags for _, flags in flags_by_token.collect()]


def test_handles_invalid_utf8_and_empty_input(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), expr("STRING(X'61FF') AS text")
    )
    assert collect_sorted_rows(align_tokenizers(invalid_df).summaries()) == [
        (0, 0, 0, 0, 0, 0, 0, "")
    ]
    empty_alignment = align_tokenizers(documents(spark, []))
    assert empty_alignment.summaries().count() == empty_alignment.groups().count() == 0


def test_query_matches_brute_force(spark, corpus_folder, corpus_sql, brute_force):
    expected = brute_force.summaries(
        corpus_sql.table("documents").to_arrow_table().to_pylist()
    )
    for row in expected:
        row["groups"] = (
            row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        )
    result_df = queries.token_alignments(spark, corpus_folder)
    assert result_df.columns == [*list(expected[0])[:-1], "groups_sha256"]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)
