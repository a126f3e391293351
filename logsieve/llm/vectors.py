"""Quantizes embeddings to integer vectors, so distances and dot products are exact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    forall,
    format_string,
    raise_error,
    transform,
    when,
)

from logsieve.llm.arrays import list_lengths, parent_indices, concat_ranges


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x).

    The result is null for a vector that is null or has a null or non-finite component. The job
    fails if a scaled component of any other vector overflows int64.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow = raise_error(
            format_string("%s times the scale exceeds 64 bits", component)
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow)

    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(all_finite, transform(embedding, quantize_component))


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow lists to matrix rows, filling missing and null components with zero."""
    lengths = list_lengths(vectors)
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"A vector has {lengths.max()} components, but only {width} are expected"
        )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix
