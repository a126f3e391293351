"""Tests that row pairs with a non-negative reach sum join exactly once, in bounded-size cells."""

import random
from collections import Counter

from logsieve.llm.staircase import Blocks, in_cells
from tests.builders import frame


def blocks(spark, reaches: list[float], num_blocks: int) -> Blocks:
    rows = [{"id": n, "row": n, "reach": reach} for n, reach in enumerate(reaches)]
    return Blocks.of(
        frame(spark, rows, "id BIGINT, row BIGINT, reach DOUBLE"), num_blocks
    )


def test_qualifying_pairs_join_once_and_ties_do_not_skew_cells(spark):
    rng = random.Random(0)
    left_reaches = [-float(rng.randrange(300)) for _ in range(200)] + [
        0.0,
        -0.0,
        -1e300,
    ]
    right_reaches = (
        [float(rng.randrange(200)) for _ in range(400)] + [100.0] * 400 + [0.0, 1e300]
    )
    join_sides = in_cells(
        blocks(spark, left_reaches, 4), blocks(spark, right_reaches, 8)
    )
    left_pdf, right_pdf = (df.toPandas() for df in join_sides)
    joined_pdf = left_pdf.merge(right_pdf, on="cell")
    pair_counts = Counter(zip(joined_pdf.id_x, joined_pdf.id_y))
    expected_pairs = {
        (i, j)
        for i, x in enumerate(left_reaches)
        for j, y in enumerate(right_reaches)
        if x + y >= 0
    }
    assert expected_pairs <= pair_counts.keys() and set(pair_counts.values()) == {1}
    assert len(pair_counts) < 1.5 * len(expected_pairs)
    assert right_pdf.cell.value_counts().max() < 1.4 * len(right_reaches) / 8
