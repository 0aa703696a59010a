"""Fitted feature transforms over array<double> feature columns.

Fitting is one aggregate (statistics or distinct categories); the fitted
state is a handful of numbers per column, applied as a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ColumnRoles:
    """Which positions are categorical (with their sorted categories) and which numeric."""

    categorical: dict[int, list[float]]
    numeric: list[int]


def infer_roles(df: DataFrame, features: str, d: int) -> ColumnRoles:
    """A column is categorical when all its values are whole numbers."""
    f = F.col(features)
    whole = df.agg(*[F.bool_and(f[i] == F.floor(f[i])).alias(f"w{i}") for i in range(d)]).first()
    cat = [i for i in range(d) if whole[i]]
    cats = {}
    if cat:
        row = df.agg(*[F.array_sort(F.collect_set(f[i])).alias(f"c{i}") for i in cat]).first()
        cats = {i: [float(v) for v in row[k]] for k, i in enumerate(cat)}
    return ColumnRoles(cats, [i for i in range(d) if i not in cats])


def population_stats(df: DataFrame, features: str, positions: list[int]) -> dict[int, tuple[float, float]]:
    f = F.col(features)
    row = df.agg(*[F.avg(f[i]) for i in positions], *[F.stddev_pop(f[i]) for i in positions]).first()
    k = len(positions)
    return {p: (float(row[j] or 0.0), float(row[k + j] or 0.0)) for j, p in enumerate(positions)}


def standardise(features: Column, stats: dict[int, tuple[float, float]]) -> list[Column]:
    """(x - mean) / population deviation per position, 0 where the deviation is 0."""
    return [F.lit(0.0) if not sd else (features[i] - F.lit(mean)) / F.lit(sd) for i, (mean, sd) in stats.items()]


def one_hot(features: Column, categories: dict[int, list[float]]) -> list[Column]:
    """One indicator per known category, in ascending order; an unseen value gives all zeros."""
    out = []
    for i, cats in categories.items():
        out += [(features[i] == F.lit(c)).cast("double") for c in cats]
    return out


def pairwise_products(values: Column, d: int, constant: bool = False) -> Column:
    """values, then values[i] * values[j] for i <= j (ordered by i, then j); optional constant first."""
    items = ([F.lit(1.0)] if constant else []) + [values[i] for i in range(d)]
    items += [values[i] * values[j] for i in range(d) for j in range(i, d)]
    return F.array(*items)


def minmax_arrays(df: DataFrame, features: str) -> tuple[list[float], list[float]]:
    """Per-dimension minimum and maximum of an array column (one aggregate, JVM-side)."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    vec = array_to_vector(F.col(features))
    row = df.select(Summarizer.metrics("min", "max").summary(vec).alias("s")).first()["s"]
    return list(map(float, row["min"])), list(map(float, row["max"]))


def minmax_scale(features: Column, lo: list[float], hi: list[float]) -> Column:
    """(x - lo) / (hi - lo) per dimension, dividing by 1 where hi = lo; not clipped."""
    span = [h - l if h != l else 1.0 for l, h in zip(lo, hi)]
    return F.zip_with(
        F.zip_with(features, F.lit(lo), lambda x, l: x - l), F.lit(span), lambda x, s: x / s
    )


def maxabs_scale(features: Column, lo: list[float], hi: list[float]) -> Column:
    """x / max|x| per dimension; a dimension with max|x| = 0 keeps its value."""
    m = [max(abs(l), abs(h)) or 1.0 for l, h in zip(lo, hi)]
    return F.zip_with(features, F.lit(m), lambda x, s: x / s)
