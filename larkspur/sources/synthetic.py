"""Seeded point clouds for clustering: one point per input row, scattered around k centres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.random import normal, uniform


def blob_centres(k: int, dim: int, seed: int, box: float = 10.0) -> np.ndarray:
    """``k`` centres drawn uniformly from ``[-box, box]^dim`` (model-sized, made on the driver)."""
    return np.random.default_rng(seed).uniform(-box, box, size=(k, dim))


def scatter_around_centres(rows: DataFrame, id_col: str, k: int = 5, dim: int = 2, seed: int = 42,
                           spread: float = 1.0, box: float = 10.0) -> DataFrame:
    """One point per row of ``rows``: (point_id, centre, x) with x ~ N(centre, spread^2 I).

    The centre of a row and its noise come from hashes of its id, so the
    points do not depend on partitioning or task retries, and the table grows
    with its input at no cost beyond one projection.
    """
    centres = blob_centres(k, dim, seed, box)
    pick = F.least(F.floor(uniform(seed, "blob_centre", F.col(id_col)) * F.lit(k)), F.lit(k - 1)).cast("int")
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    with_centre = rows.select(F.col(id_col).alias("point_id"), pick.alias("centre"))
    coords = [
        F.element_at(F.element_at(table, F.col("centre") + 1), j + 1) + F.lit(spread) * normal(seed, f"blob_noise_{j}", F.col("point_id"))
        for j in range(dim)
    ]
    return with_centre.select("point_id", "centre", F.array(*coords).alias("x"))


def regression_targets(rows: DataFrame, id_col: str, d: int = 1, noise: float = 0.2, seed: int = 42,
                       shape: str = "linear", low: float = 0.0, high: float = 7.0) -> DataFrame:
    """One labelled regression row per input row: (row_id, features, label).

    Features are seeded uniforms on ``[low, high]``. ``linear`` labels are
    ``x . w + N(0, noise^2)`` with seeded weights ``w``; ``sine`` labels are
    ``sin(x_0) + N(0, noise^2)``.
    """
    xs = [F.lit(low) + F.lit(high - low) * uniform(seed, f"regression_x_{j}", F.col(id_col)) for j in range(d)]
    eps = F.lit(noise) * normal(seed, "regression_noise", F.col(id_col))
    if shape == "sine":
        target = F.sin(xs[0]) + eps
    else:
        w = np.random.default_rng(seed).normal(size=d)
        target = sum((x * F.lit(float(wj)) for x, wj in zip(xs[1:], w[1:])), xs[0] * F.lit(float(w[0]))) + eps
    return rows.select(F.col(id_col).alias("row_id"), F.array(*xs).alias("features"), target.alias("label"))


def labelled_points(rows: DataFrame, id_col: str, d: int = 2, classes: int = 2, seed: int = 42,
                    separation: float = 2.0) -> DataFrame:
    """One classification row per input row: (row_id, features, label), each class a unit Gaussian around its own centre."""
    centres = np.random.default_rng(seed).normal(scale=separation, size=(classes, d))
    label = F.least(F.floor(uniform(seed, "class_label", F.col(id_col)) * F.lit(classes)), F.lit(classes - 1)).cast("int")
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    labelled = rows.select(F.col(id_col).alias("row_id"), label.alias("label"))
    xs = [F.element_at(F.element_at(table, F.col("label") + 1), j + 1) + normal(seed, f"class_noise_{j}", F.col("row_id"))
          for j in range(d)]
    return labelled.select("row_id", F.array(*xs).alias("features"), "label")
