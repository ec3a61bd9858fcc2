"""Whole-number vectors from embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(vector: str, scale: int) -> Column:
    """Every component ``x`` as ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def complete(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there, not empty, and free of null, NaN and infinite components."""
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def as_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
