"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """False for a NULL vector and for one with a NULL or non-finite component."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.col(vector).isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def scaled(vector: str, steps: int) -> Column:
    """Each component times ``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of integer lists as rows of ``width`` numbers, short ones filled with 0."""
    lengths = np.asarray(column.value_lengths(), np.int64)
    values = np.asarray(column.flatten(), np.int64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out
