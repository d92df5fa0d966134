"""Distributed Gram matrix computation for tall-and-skinny matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.vectors import as_matrix


def gram_matrix(df: DataFrame, vector_col: str, dim: int) -> np.ndarray:
    """Compute ``X'X`` for the vectors in ``vector_col``. Its size depends only on ``dim``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dim * dim)
        for batch in batches:
            vectors = as_matrix(batch[vector_col], dim)
            total += (vectors.T @ vectors).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.select(vector_col).mapInArrow(
        compute_partial_sums, "entry bigint, value double"
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return gram.reshape(dim, dim)
