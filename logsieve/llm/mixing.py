"""Mix sources by target weight into shards that are each a representative sample of the mix.

Each source's documents are concatenated in random order and split into blocks of words. Its target
is an exact quota of such blocks. A binary tree over the shards splits the quotas: at every node, a
multivariate hypergeometric draw decides how many of each source's blocks go to the left child. A
shard thus gets a range of each source's draws, which a permutation maps to blocks unique to that
shard within the epoch. Each shard then shuffles its own blocks. The sources end up interleaved as
if all blocks had been shuffled together, without a global sort.

Only built-in Spark functions are used. The texts are read once to count their words, and the mix is
planned from those counts. `Mix.with_text` then joins the text back in.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from logsieve.llm.draws import multivariate_hypergeometric, permute_index
from logsieve.llm.feistel import let
from logsieve.plans.running import sum_after, sum_before, with_running_aggregates
from logsieve.plans.scratch import stored
from logsieve.plans.settings import get_shuffle_partitions

_WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]*"

_MIN_SHARDS, _BLOCKS_PER_SHARD = 16, 2**17
_DRAWS_PER_ROW = 4096
_LEVELS_PER_SHUFFLE = 4
_RANGES_PER_PARTITION = 4

# Composite key, because `doc_id` alone may be null or duplicated.
_DOCUMENT_KEY = ["doc_id", "source_key", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus size, in at most `max_repeats` epochs.

    `shards` defaults to one per 131,072 blocks, with a minimum of 16.
    """

    volume: float = 1.0
    max_repeats: int = 1
    block_words: int = 1024
    shards: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.max_repeats, self.block_words) < 1:
            raise ValueError(
                "The volume must not be negative, and repeats and blocks at least 1"
            )
        if self.shards is not None and self.shards < 1:
            raise ValueError("There must be at least one shard")


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    `sources` lists each `source` with its `weight`, and its `source_size`, `target` and `quota` in
    words. `pieces` has one row per sampled document span: `length` words from the zero-based word
    index `start`. A piece begins at `offset` in its block, and blocks are numbered consecutively by
    `position` within each `shard`. `epoch` is the zero-based pass over the piece's source.
    """

    sources: DataFrame
    pieces: DataFrame
    _documents: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, `source_size`, `target` and words sampled (`taken`)."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        joined = self._documents.join(sampled_words, "row", "left").fillna(0, "taken")
        return joined.select("doc_id", "size", "source_size", "target", "taken")

    def with_text(self, documents: DataFrame) -> DataFrame:
        """Return the pieces with their `text`, extracted from the documents that were mixed.

        Every word keeps its trailing whitespace. Each document is split once, regardless of length.
        """
        join_key = struct(*_DOCUMENT_KEY).alias("document")
        output_columns = self.pieces.drop("row", *_DOCUMENT_KEY[1:]).columns
        grouped = self.pieces.groupBy("row", join_key).agg(
            collect_list(struct(*output_columns))
        )
        texts = (
            _select_with_keys(documents, "text")
            .select(join_key, "text")
            .dropDuplicates(["document"])
        )

        def extract_pieces(words: Column) -> Column:
            def add_text(piece: Column) -> Column:
                span = F.slice(
                    words, (piece.start + 1).cast("int"), piece["length"].cast("int")
                )
                return piece.withField("text", array_join(span, ""))

            return transform("pieces", add_text)

        # Duplicate rows share one join key. The rebalance lets AQE split such a skewed key.
        joined = grouped.toDF("row", "document", "pieces").join(
            texts.hint("rebalance"), "document"
        )
        words = regexp_extract_all("text", lit(_WORD + _GAP), 0)
        return joined.select(inline(let(words, extract_pieces)))


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> Mix:
    """Plan a mix in which each `source` contributes words in proportion to its `weight`.

    Targets are capped at `max_repeats` epochs, and the excess is redistributed to the other sources
    by weight. A source contributes exactly its target, rounded to a word, so a block may split a
    document. Block counts differ by at most one between shards.

    A null source is treated as a separate source. Sources without a positive weight contribute
    nothing, and multiple weights for one source are summed. A null or blank text has no words.
    Every row is a separate document, even if it is a duplicate or its `doc_id` is null. Other
    columns are ignored, and empty input gives an empty mix. The result depends only on the rows and
    the config, not on row order or partitioning.
    """
    word_count = (
        coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long").alias("size")
    )
    # Materialize so that row ids stay stable across task retries.
    sizes = stored(
        _select_with_keys(
            documents, word_count, monotonically_increasing_id().alias("row")
        ),
        "sizes",
    )
    sources = stored(_with_targets(sizes, weights, config), "sources")
    doc_offsets = stored(_with_word_offsets(sizes, sources, config.seed), "laid-out")
    blocks = _draw_blocks(
        _split_quotas(sources, config).join(sources, "source_no"), config
    )
    source_summary = sources.select(
        "source", "source_size", "weight", "target", "quota"
    )
    return Mix(
        source_summary,
        _build_pieces(doc_offsets, blocks, config.block_words),
        doc_offsets,
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, null last."""
    sources = stored(
        documents.select("source", _source_key()).distinct(), "source-names"
    )
    numbered = _with_global_running(sources, ["source_key"], number=sum_before(lit(1)))
    weight = lit([float(weight) for weight in cycle])[col("number") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def write_mix(pieces: DataFrame, path: str) -> None:
    """Write the pieces as Parquet, partitioned by shard and sorted in mix order."""
    sorted_pieces = pieces.repartition("shard").sortWithinPartitions(
        "shard", "position", "offset"
    )
    sorted_pieces.write.partitionBy("shard").parquet(path)


def _source_key() -> Column:
    """Return a non-null key for `source` that preserves its sort order, with nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _select_with_keys(documents: DataFrame, *columns: Column | str) -> DataFrame:
    text_hash = xxhash64("text").alias("text_hash")
    return documents.select("doc_id", _source_key(), text_hash, *columns)


def _with_global_running(df: DataFrame, order_by: list[str], **aggregates) -> DataFrame:
    return with_running_aggregates(
        df.withColumn("all", lit(0)), ["all"], order_by, **aggregates
    ).drop("all")


def _with_targets(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`, word `quota`, number of `draws` and index `source_no`.

    This is water-filling: every uncapped target is a common level times its weight. Capping the
    wrong sources only leaves less for the others, so the level is the maximum over all choices of
    capped sources. Only prefixes in ascending order of capacity per weight need to be considered.
    """
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    size = col("source_size")
    weight = col("weight")
    capacity = size * config.max_repeats
    max_level = coalesce(try_divide(capacity, weight), lit(float("inf")))
    sources = (
        totals.join(source_weights, "source_key", "left")
        .fillna(0, "weight")
        .withColumn("room", max_level)
    )
    ranked = _with_global_running(
        stored(sources, "source-sizes"),
        ["room", "source_key"],
        source_no=sum_before(lit(1)),
        stopped=sum_before(capacity),
        later=sum_after(weight),
    )
    budget = config.volume * (sizes.agg(F.sum("size")).first()[0] or 0)
    candidate_levels = try_divide(budget - col("stopped"), weight + col("later"))
    level = ranked.agg(F.max(candidate_levels)).first()[0] or 0.0

    target = least(capacity.cast("double"), level * weight)
    quota = least(capacity, F.round(target).cast("long"))
    full_epochs, remainder = _divmod(quota, greatest(size, lit(1)))
    draws = full_epochs * _block_count(size, config) + _block_count(remainder, config)
    source = when(col("source_key") != "1", substr("source_key", lit(2)))
    new_columns = {"source": source, "target": target, "quota": quota, "draws": draws}
    return ranked.withColumns(new_columns).drop("room", "stopped", "later")


def _with_word_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each document's source columns and its word offset within the source, `first_word`.

    Documents are ordered by a hash, whose leading bits split each source into even ranges. Running
    word counts are computed per range, so the per-source window only processes the range totals.
    """
    prefix_bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(sizes.sparkSession)
    ).bit_length()
    sort_hash = xxhash64(lit(seed), *_DOCUMENT_KEY)
    range_keys = ["source_key", "stretch"]
    bucketed = sizes.withColumn("stretch", shiftright(sort_hash, 64 - prefix_bits))
    totals = (
        bucketed.groupBy(range_keys)
        .agg(F.sum("size").alias("size"))
        .join(sources, "source_key")
    )

    def count_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size")

    range_offset = count_preceding_words(
        Window.partitionBy("source_key").orderBy("stretch")
    )
    local_offset = count_preceding_words(
        Window.partitionBy(range_keys).orderBy(sort_hash, "text_hash", "row")
    )
    joined = bucketed.join(
        totals.withColumn("first_word", range_offset).drop("size"), range_keys
    )
    return joined.withColumn("first_word", col("first_word") + local_offset).drop(
        "stretch"
    )


def _split_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each `shard` and `source_no` a range of `count` draws starting at `first`.

    Each row holds one page of sources for one tree node, which covers shards [`low`, `high`). It
    samples the page totals for the left child, identically for every page of the node, and then the
    counts for its own sources. For n sources, a row therefore holds only about sqrt(n) entries.
    """
    active_sources = sources.where(col("draws") > 0)
    num_pages = math.isqrt(active_sources.count()) + 1
    page = (col("source_no") % num_pages).cast("int").alias("page")
    totals = dict(active_sources.groupBy(page).agg(F.sum("draws")).collect())
    num_blocks = sum(totals.values())
    num_shards = config.shards or max(_MIN_SHARDS, -(-num_blocks // _BLOCKS_PER_SHARD))

    page_sources = sort_array(collect_list(struct("source_no", "draws"))).alias(
        "listed"
    )
    page_totals = ",".join(str(totals.get(page_no, 0)) for page_no in range(num_pages))
    nodes = (
        active_sources.groupBy(page)
        .agg(page_sources)
        .select(
            "page",
            col("listed.source_no"),
            lit(0).alias("low"),
            lit(num_shards).alias("high"),
            split(lit(page_totals), ",").cast("array<long>").alias("totals"),
            col("listed.draws").alias("count"),
            array_repeat(lit(0).cast("long"), F.size("listed")).alias("first"),
        )
    )
    children = _split_node(num_blocks, num_shards, config.seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select("page", "source_no", inline(children))
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(nodes.sparkSession), "page", "low"
            )
    draw_ranges = inline(arrays_zip("source_no", "first", "count"))
    return nodes.select(col("low").alias("shard"), draw_ranges).where(col("count") > 0)


def _split_node(num_blocks: int, num_shards: int, seed: int) -> Column:
    """Split a tree row into its two children, omitting any child with no draws."""
    low = col("low")
    high = col("high")
    page = col("page")
    totals = col("totals")
    count = col("count")
    first = col("first")
    middle = shiftright(low + high, 1)

    def count_blocks_before(shard: Column) -> Column:
        return shard.cast("long") * (num_blocks // num_shards) + least(
            shard, lit(num_blocks % num_shards)
        )

    def build_node(*values: Column) -> Column:
        names = ("low", "high", "totals", "count", "first")
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def split_page(left_totals: Column) -> Column:
        def build_children(left_counts: Column) -> Column:
            right_totals = zip_with(
                totals, left_totals, lambda total, left: total - left
            )
            right_counts = zip_with(
                count, left_counts, lambda total, left: total - left
            )
            right_starts = zip_with(
                first, left_counts, lambda start, left: start + left
            )
            return array(
                build_node(low, middle, left_totals, left_counts, first),
                build_node(middle, high, right_totals, right_counts, right_starts),
            )

        page_key = xxhash64(lit(seed), low, high, page, lit("sources"))
        return let(
            multivariate_hypergeometric(count, left_totals[page], page_key),
            build_children,
        )

    left_size = count_blocks_before(middle) - count_blocks_before(low)
    node_key = xxhash64(lit(seed), low, high)
    children = let(multivariate_hypergeometric(totals, left_size, node_key), split_page)
    return F.filter(children, lambda child: child.totals[page] > 0)


def _draw_blocks(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per draw, with its source `block`, sampled `words`, shard and position.

    Each epoch uses its own permutation of the source's full blocks and ends with the partial block.
    """
    last_draw = col("first") + col("count") - 1
    run_start = col("run")
    draws = (
        quotas.withColumn(
            "run", explode(sequence("first", last_draw, lit(_DRAWS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(quotas.sparkSession), "shard")
        .withColumn(
            "draw",
            explode(
                sequence(run_start, least(last_draw, run_start + _DRAWS_PER_ROW - 1))
            ),
        )
    )
    size = col("source_size")
    block_size = lit(config.block_words)
    epoch, step = _divmod(col("draw"), _block_count(size, config))
    full_blocks, _ = _divmod(size, block_size)
    epoch_key = xxhash64(lit(config.seed), "source_key", epoch)
    block = when(
        step < full_blocks, permute_index(step, full_blocks, epoch_key)
    ).otherwise(step)
    word_count = least(
        block_size, least(size, col("quota") - epoch * size) - step * block_size
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(epoch_key, step), "source_no", "draw"
    )
    position = (row_number().over(shard_window) - 1).cast("long")
    new_columns = {
        "block": block,
        "words": word_count,
        "epoch": epoch,
        "position": position,
    }
    return stored(
        draws.withColumns(new_columns).select("source_no", "shard", *new_columns),
        "blocks",
    )


def _build_pieces(
    doc_offsets: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    """Intersect documents with sampled blocks. A block matches at most `block_words` documents."""
    doc_start = col("first_word")
    block_size = lit(block_words)
    doc_end = doc_start + col("size")
    block_start = col("block") * block_size
    block_range = sequence(
        _divmod(doc_start, block_size)[0], _divmod(doc_end - 1, block_size)[0]
    )
    doc_blocks = doc_offsets.where(col("size") > 0).withColumn(
        "block", explode(block_range)
    )
    start = greatest(doc_start, block_start)
    stop = least(doc_end, block_start + col("words"))
    overlaps = doc_blocks.join(blocks, ["source_no", "block"]).where(start < stop)
    return overlaps.select(
        "shard",
        "position",
        (start - block_start).alias("offset"),
        "source",
        "epoch",
        *_DOCUMENT_KEY,
        "row",
        (start - doc_start).alias("start"),
        (stop - start).alias("length"),
    )


def _block_count(word_count: Column, config: MixConfig) -> Column:
    return _divmod(word_count + config.block_words - 1, lit(config.block_words))[0]


def _divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    """Return the integer quotient and the remainder."""
    return call_function("div", dividend, divisor), dividend % divisor
