"""Vector columns: which rows can be compared, and arrays of numbers from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """Whether a vector is there and each component is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def matrix(vectors: list, width: int = 0) -> np.ndarray:
    """One row of doubles per vector; shorter ones end in zeros."""
    width = max([width, *map(len, vectors)])
    if all(len(v) == width for v in vectors):
        return np.array(vectors, float).reshape(len(vectors), width)
    return np.array([[*v, *[0.0] * (width - len(v))] for v in vectors])
