"""Distributed summation of fixed-length vectors, such as counts or weights, built by parallel tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockledger.llm.arrays import list_array

STRIPED_VECTOR_SCHEMA = "stripe bigint, places array<bigint>, values array<double>"

_NUM_STRIPES = 256


def to_sparse_stripes(vector: np.ndarray) -> pa.RecordBatch:
    """Partition a vector's non-zero entries into stripes (index ranges) that can be summed in parallel."""
    indices = np.flatnonzero(vector)
    stripes, sizes = np.unique(
        indices * _NUM_STRIPES // len(vector), return_counts=True
    )
    columns = [stripes, list_array(indices, sizes), list_array(vector[indices], sizes)]
    return pa.record_batch(columns, ["stripe", "places", "values"])


def sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum vectors encoded by `to_sparse_stripes`, collecting at most `length` entries regardless of input size."""

    def sum_to_dense(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(length)
        for batch in batches:
            np.add.at(
                total,
                batch["places"].flatten().to_numpy(),
                batch["values"].flatten().to_numpy(),
            )
        return total

    sums = vectors.repartition("stripe").mapInArrow(
        lambda batches: [to_sparse_stripes(sum_to_dense(batches))],
        STRIPED_VECTOR_SCHEMA,
    )
    return sum_to_dense(sums.toArrow().to_batches())
