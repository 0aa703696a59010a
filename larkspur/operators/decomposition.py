"""Covariance, principal components and projections of wide array features.

The covariance comes from JVM-side aggregates (MLlib's Summarizer and
Pearson correlation, both tree-aggregated): one d x d matrix, model-sized,
reaches the driver; eigen decompositions run on it with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType


def covariance(df: DataFrame, features: str) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean vector, population covariance matrix) of an array<double> column."""
    vec = df.select(array_to_vector(F.col(features)).alias("v"))
    stats = vec.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("v")).alias("s")).first()["s"]
    n = int(stats["count"])
    mean = np.asarray(stats["mean"].toArray())
    if n < 2:
        return n, mean, np.zeros((len(mean), len(mean)))
    sample_sd = np.sqrt(np.asarray(stats["variance"].toArray()))
    corr = np.asarray(Correlation.corr(vec, "v", "pearson").first()[0].toArray())
    corr = np.where(np.isfinite(corr), corr, 0.0)
    cov = corr * np.outer(sample_sd, sample_sd) * ((n - 1) / n)
    np.fill_diagonal(cov, sample_sd**2 * ((n - 1) / n))
    return n, mean, cov


def _signed(v: np.ndarray) -> np.ndarray:
    """Flip a vector so that its largest-magnitude entry is positive."""
    return v if v[np.argmax(np.abs(v))] >= 0 else -v


def principal_components(cov: np.ndarray, k: int, decimals: int = 4) -> list[tuple[int, float, list[float]]]:
    """Leading k eigenpairs by decreasing eigenvalue; unit vectors signed and rounded (half to even)."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:k]
    return [(i, float(vals[j]), (np.round(_signed(vecs[:, j]), decimals) + 0.0).tolist()) for i, j in enumerate(order)]


def power_components(cov: np.ndarray, k: int, seed: int, steps: int = 10, decimals: int = 4) -> list[tuple[int, float, list[float]]]:
    """k components by power iteration with deflation; each starts from a seeded uniform [-1, 1] vector."""
    rng = np.random.default_rng(seed)
    a = cov.copy()
    out = []
    for i in range(k):
        v = rng.uniform(-1.0, 1.0, size=a.shape[0])
        lam = 0.0
        for _ in range(steps):
            w = a @ v
            lam = float(np.linalg.norm(w))
            if lam == 0.0:
                break
            v = w / lam
        a = a - lam * np.outer(v, v)
        out.append((i, lam, (np.round(v, decimals) + 0.0).tolist()))
    return out


def project(df: DataFrame, features: str, components: np.ndarray, keep: list[str], out: str = "projection") -> DataFrame:
    """Dot products of every row with each component (rows x d times d x k), in Arrow batches."""
    comps = np.asarray(components, dtype=np.float64)
    schema = StructType([f for f in df.select(*keep).schema.fields] + [StructField(out, ArrayType(DoubleType()))])

    def batches(it):
        for pdf in it:
            x = np.stack(pdf[features].to_numpy()) if len(pdf) else np.zeros((0, comps.shape[0]))
            res = pdf[keep].copy()
            res[out] = list(x @ comps) if len(pdf) else []
            yield res

    cols = keep if features in keep else keep + [features]
    return df.select(*cols).mapInPandas(batches, schema)


def nearest_centres(df: DataFrame, features: str, centres: np.ndarray, keep: list[str]) -> DataFrame:
    """keep + (cluster, d2): nearest centre by squared distance, ties to the lower index."""
    c = np.asarray(centres, dtype=np.float64)
    schema = StructType(list(df.select(*keep).schema.fields) + [StructField("cluster", IntegerType()), StructField("d2", DoubleType())])

    def batches(it):
        for pdf in it:
            res = pdf[keep].copy()
            if len(pdf):
                x = np.stack(pdf[features].to_numpy())
                exact = np.empty((x.shape[0], c.shape[0]))
                for j in range(c.shape[0]):
                    exact[:, j] = ((x - c[j]) ** 2).sum(1)
                res["cluster"] = exact.argmin(1).astype(np.int32)
                res["d2"] = exact.min(1)
            else:
                res["cluster"], res["d2"] = pd.Series(dtype=np.int32), pd.Series(dtype=float)
            yield res

    cols = keep if features in keep else keep + [features]
    return df.select(*cols).mapInPandas(batches, schema)
