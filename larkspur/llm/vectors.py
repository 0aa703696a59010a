"""Checks and conversions shared by the vector operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vec: str) -> Column:
    """True for a non-empty vector whose components are all finite numbers."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vec).isNotNull() & (F.size(vec) > 0) & finite, F.lit(False))


def unit_rows(column) -> np.ndarray:
    """Vectors as double-precision rows of length one; scaled first, so that squares don't overflow."""
    x = np.stack([np.asarray(v, np.float64) for v in column])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
