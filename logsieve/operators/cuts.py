"""Propagates scan state and open messages across the block boundaries of a split log.

Blocks are summarized in parallel. One task per log then chains the summaries' numeric state to
find the message that is open at the end of each block. That message's lines are stored in the same
summary, so its text does not need to be rescanned or reshuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, coalesce, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import ArrayType

from logsieve.operators import spans
from logsieve.plans.blocks import Blocked
from logsieve.plans.scratch import materialize

# Initial limit on remaining line counts in the per-block lookup tables. Exceeding it rebuilds them.
_INITIAL_DEPTH = 256

# Maximum number of trailing lines stored in a block summary.
_TAIL_LINES = 1024

_BLOCK_KEY = ["log_id", "block"]


@dataclass(frozen=True)
class BlockBoundaries:
    """The block `entries` and `summaries` of split logs, with at most two rows per boundary.

    `most_handed` is the maximum number of lines that any block carries over to the next.
    """

    entries: DataFrame
    summaries: DataFrame
    most_handed: int

    @property
    def any_crossed(self) -> bool:
        return self.most_handed > 0

    def enter(self, chunks: Blocked) -> Blocked:
        """Set `carried` to the scan state at the start of each chunk's block."""
        entries = broadcast(self.entries.select(*_BLOCK_KEY, "entry"))
        joined = chunks.rows.join(entries, _BLOCK_KEY, "left")
        return replace(chunks, rows=joined).with_columns(
            carried=coalesce("entry", "carried")
        )

    def handed_runs(self) -> DataFrame:
        """Return runs (see `operators.runs`) continuing into the next block, except `long_runs`."""
        line_count = col("handed_lines").cast("int")
        carryover_blocks = self.entries.where(
            col("handed_lines").between(1, _TAIL_LINES)
        )
        lines = F.slice("tail", -line_count, line_count)
        return self.summaries.join(broadcast(carryover_blocks), _BLOCK_KEY).select(
            "log_id",
            "exit.head_line",
            "exit.line_no",
            (col("exit.line_no") - line_count + 1).alias("first_line_no"),
            lines[0].rule_id.alias("rule_id"),
            lines[0].lvl.alias("lvl"),
            lines[0].log_file.alias("first_log_file"),
            array_join(lines.line, "\n").alias("message"),
        )

    def long_runs(self) -> DataFrame | None:
        """Return the block key and last `line_no` of runs too long for a summary, or None."""
        if self.most_handed <= _TAIL_LINES:
            return None
        oversized = self.entries.where(col("handed_lines") > _TAIL_LINES)
        return oversized.select(*_BLOCK_KEY, "exit.line_no")

    @staticmethod
    def blocks_of(runs: DataFrame, chunks: Blocked) -> Blocked:
        """Filter chunks to the blocks containing `runs`. The filter applies before the shuffle."""
        block_hash = xxhash64(*_BLOCK_KEY)
        return chunks.where(
            block_hash.isin([value for (value,) in runs.select(block_hash).collect()])
        )


def resolve_block_boundaries(
    lines: DataFrame, carryover_columns: Sequence[Column | str] = ()
) -> BlockBoundaries:
    """Compute the state at each block boundary from the classified lines of split logs.

    `carryover_columns` supplies the fields of `spans.CARRYOVER_LINE`. If omitted, only scan state
    is propagated.
    """
    names = [*_BLOCK_KEY, *spans.CONTROL_COLUMNS]
    projected = lines.select(*names, *carryover_columns).toDF(
        *names, *spans.CARRYOVER_LINE.names[: len(carryover_columns)]
    )
    summary_schema, entry_schema = map(
        from_arrow_schema, (spans.BLOCK_SUMMARY_SCHEMA, spans.BLOCK_ENTRY_SCHEMA)
    )
    if carryover_columns:
        summary_schema.add("tail", ArrayType(from_arrow_type(spans.CARRYOVER_LINE)))
    depth = _INITIAL_DEPTH
    while True:
        summarize = partial(
            spans.summarize,
            depth=depth,
            tail_lines=_TAIL_LINES if carryover_columns else 0,
        )
        summaries = projected.mapInArrow(summarize, summary_schema)
        if carryover_columns:
            summaries = materialize(summaries)
        by_log = summaries.drop("tail").groupBy("log_id")
        entries = by_log.applyInArrow(spans.chain_blocks, entry_schema).toArrow()
        if not entries["entry"].null_count:
            max_carryover_lines = pc.max(entries["handed_lines"]).as_py() or 0
            return BlockBoundaries(
                lines.sparkSession.createDataFrame(entries),
                summaries,
                max_carryover_lines,
            )
        depth *= _INITIAL_DEPTH
