"""A keyed permutation of mixed-radix numbers, as a Spark expression.

This is an alternating Feistel network with digit-wise addition, following Bellare, Rogaway and
Spies, "The FFX Mode of Operation for Format-Preserving Encryption" (2010). The halves are the
digits at even and odd positions, and the round function is keyed SHA-256. It is not a certified
cipher.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

ROUNDS = 10


def permute(
    digits: Column, radices: Column, tweak: Column, secret: str, inverse: bool = False
) -> Column:
    """Map an array of `digits`, each below its radix, one-to-one to another such array.

    Each `tweak` selects a different permutation. Set `inverse` to apply the inverse permutation.
    """
    key = lit(hashlib.sha256(secret.encode()).hexdigest())
    round_indices = list(range(ROUNDS))[:: -1 if inverse else 1]

    def apply_round(state: Column, round_index: Column) -> Column:
        def in_target_half(position: Column) -> Column:
            return (position + round_index) % 2 == 0

        def update_target_half(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                digest = sha2(concat_ws("|", seed, position), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    digit - shift if inverse else digit + shift, radices[position]
                )
                return when(in_target_half(position), shifted.cast("int")).otherwise(
                    digit
                )

            return transform(state, shift_digit)

        source_half = F.filter(state, lambda _, position: ~in_target_half(position))
        hash_inputs = (
            key,
            round_index,
            source_half.cast("string"),
            radices.cast("string"),
            tweak,
        )
        return let(sha2(concat_ws("|", *hash_inputs), 256), update_target_half)

    return aggregate(lit(round_indices), digits.cast("array<int>"), apply_round)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]
