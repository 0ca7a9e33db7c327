"""Columns of vectors as matrices, a batch at a time, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of a vector that isn't empty, the greater one on ties; 0 without any."""
    lengths = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def is_finite(vector: F.Column, length: int) -> F.Column:
    """Whether a vector has ``length`` components, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == length) & ~odd


def finite_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Per batch, the rows whose last column is a vector of ``length`` finite numbers, and these as a matrix."""
    for batch in batches:
        vectors = batch.column(batch.num_columns - 1)
        right = np.asarray(vectors.value_lengths().fill_null(0)) == (length or -1)
        rows = batch.filter(pa.array(right))
        values = rows.column(rows.num_columns - 1).flatten().cast(pa.float64()).fill_null(np.nan)
        matrix = np.asarray(values).reshape(len(rows), length)
        finite = np.isfinite(matrix).all(axis=1)
        if finite.any():
            yield rows.filter(pa.array(finite)), matrix[finite]
