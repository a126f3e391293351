"""Random sampling as Spark expressions, made deterministic across reruns by hashing a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from logsieve.llm.feistel import let

# Outcomes further than this from the mean have a combined probability below 1e-17.
_DEVIATIONS, _MARGIN = 9, 30
_SWAP_ROUNDS = 32


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the `successes` in a `population` appear in `draws` without replacement.

    Uses weighted reservoir sampling over the outcomes in ascending order: each one replaces the
    current choice with probability equal to its share of the cumulative probability. This needs
    only the ratio of consecutive probabilities.
    """
    n_total, n_successes, n_draws = (
        count.cast("double") for count in (population, successes, draws)
    )
    success_rate, sample_rate = (
        count / greatest(n_total, lit(1)) for count in (n_successes, n_draws)
    )
    mean = n_draws * success_rate
    tail_cutoff = (
        _DEVIATIONS * sqrt(mean * (1 - success_rate) * (1 - sample_rate)) + _MARGIN
    )
    lower = greatest(lit(0), draws + successes - population, floor(mean - tail_cutoff))
    upper = least(successes, draws, ceil(mean + tail_cutoff))

    def update_sample(acc: Column, outcome: Column) -> Column:
        chosen = when(_uniform(key, outcome) < acc.share, outcome).otherwise(acc.chosen)
        weight = acc.share * (n_successes - outcome) * (n_draws - outcome)
        share = weight / (
            weight + (outcome + 1) * (n_total - n_successes - n_draws + outcome + 1)
        )
        return struct(chosen.alias("chosen"), share.alias("share"))

    initial_state = struct(lower.alias("chosen"), lit(1.0).alias("share"))
    return aggregate(sequence(lower, upper), initial_state, update_sample).chosen


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample per-category counts for `draws` without replacement, given category sizes `counts`."""

    def sample_category(urn: Column, count: Column) -> Column:
        def update_urn(n_sampled: Column) -> Column:
            return _urn_state(
                urn.left - count,
                urn.wanted - n_sampled,
                array_append(urn.taken, n_sampled),
            )

        category_key = xxhash64(key, F.size(urn.taken))
        return let(
            hypergeometric(urn.left, count, urn.wanted, category_key), update_urn
        )

    total = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    initial_state = _urn_state(total, draws, array().cast("array<long>"))
    return aggregate(counts, initial_state, sample_category).taken


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed permutation of the range [0, `size`).

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size.
    """

    def apply_round(position: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), size) - position, size)
        should_swap = xxhash64(key, round_index, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), apply_round
    )


def _urn_state(
    items_left: Column, draws_left: Column, sampled_counts: Column
) -> Column:
    return struct(
        items_left.alias("left"),
        draws_left.cast("long").alias("wanted"),
        sampled_counts.alias("taken"),
    )


def _uniform(*keys: Column) -> Column:
    """Hash `keys` to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53
