"""Exact top-k by inner product, found by refining score histograms.

Queries and rows meet in blocks.  Every pass scores all of them; the first
passes only return counts per score bin, which are summed over all blocks and
narrow down each query's k-th best score until it is known exactly.  The last
pass returns the rows at or above it, so only results are ever shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.llm.vectors import usable
from larkspur.sources.tables import read_table

QUERY_BLOCK = 1_024
ROW_BLOCK = 16_384
BINS = 256
_EXACT = 2.0**53


def _scores(queries: pd.DataFrame, rows: pd.DataFrame, scale: float) -> np.ndarray:
    """Integer inner products; a query's own row gets the lowest value."""
    q, r = (np.floor(scale * np.stack([np.asarray(v, np.float64) for v in x["vec"]])) for x in (queries, rows))
    if len(q) and len(r) and np.abs(q).max() * np.abs(r).max() * q.shape[1] < _EXACT:
        s = (q @ r.T).astype(np.int64)
    else:
        whole = lambda m: np.array([[int(v) for v in row] for row in m], dtype=object)
        s = np.clip(whole(q) @ whole(r).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)
    s[queries["id"].to_numpy()[:, None] == rows["id"].to_numpy()[None, :]] = np.iinfo(np.int64).min
    return s


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    query_block: int = QUERY_BLOCK,
    row_block: int = ROW_BLOCK,
    bins: int = BINS,
) -> DataFrame:
    """The ``k`` best rows of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A component x counts as ``floor(scale * x)``; scores are integer inner
    products, ties go to the smaller id and a query never finds its own id.
    Vectors that are null, empty or hold null or non-finite components, and rows
    without an id, take no part; exact repeats of a row count once.  Only vectors
    of equal length are compared.  With fewer than ``k`` other rows all are
    returned.  Scores beyond 64 bits are held at the largest 64-bit value.
    """
    rows = (
        vectors.where(usable(vec_col) & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("vec"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .distinct()
    )
    rows = stored(rows.withColumn("dim", F.size("vec")), "vectors")
    peak = F.array_max(F.transform("vec", lambda x: F.abs(x.cast("double"))))
    n, n_queries, largest, dim = rows.agg(F.count(F.lit(1)), F.sum(F.col("asks").cast("long")), F.max(peak), F.max("dim")).first()
    n_r, n_q = max(1, math.ceil(n / row_block)), max(1, math.ceil((n_queries or 0) / query_block))
    reach = min(int(min(scale * (largest or 0) + 1, 2.0**32) ** 2 * (dim or 0)) + 1, 2**63 - 1)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    base = rows.select("id", "vec", "dim", every(n_q).alias("qb"), block(n_r).alias("rb")).toDF("id", "vec", "dim", "qb", "rb").groupBy("dim", "qb", "rb")
    asked = rows.where("asks").select("id", "vec", "dim", block(n_q).alias("qb"))
    # Where each query's k-th best score lies, and how many scores are above that range.
    state = asked.select("id", "dim", F.lit(-reach).cast("long").alias("lo"), F.lit(reach).cast("long").alias("hi"), F.lit(0).cast("long").alias("above"))

    def paired(state: DataFrame):
        placed = asked.join(state, ["id", "dim"]).select("*", every(n_r).alias("rb"))
        return placed.groupBy("dim", "qb", "rb").cogroup(base)

    def counts(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"id": [], "dim": [], "bin": [], "n": []})
        s = _scores(queries, rows, scale)
        lo, hi = queries["lo"].to_numpy()[:, None], queries["hi"].to_numpy()[:, None]
        # Distances between 64-bit scores need all 64 bits, without a sign.
        width = (hi - lo).view(np.uint64) // np.uint64(bins) + np.uint64(1)
        # Bins count down from the top of the range; what lies outside goes to a last bin.
        b = np.where((s >= lo) & (s <= hi), ((hi - s).view(np.uint64) // width).astype(np.int64), bins)
        b += np.arange(len(b))[:, None] * (bins + 1)
        n = np.bincount(b.ravel(), minlength=len(b) * (bins + 1)).reshape(len(b), -1)[:, :bins]
        # Below the k-th best of this block nothing can be the k-th best of all.
        q, at = np.nonzero((n > 0) & (np.cumsum(n, axis=1) - n < k))
        return pd.DataFrame({"id": queries["id"].to_numpy()[q], "dim": queries["dim"].to_numpy()[q], "bin": at, "n": n[q, at]})

    spread = 2 * reach + 1
    while spread > 1:
        found = paired(state).applyInPandas(counts, "id long, dim int, bin long, n long").groupBy("id", "dim", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id", "dim").orderBy("bin")
        held = found.join(state, ["id", "dim"]).withColumn("upto", F.col("above") + F.sum("n").over(down))
        # A query with fewer than k rows keeps its last bin.
        hit = F.coalesce(F.min(F.when(F.col("upto") >= k, F.struct("bin", (F.col("upto") - F.col("n")).alias("above")))), F.max(F.struct("bin", (F.col("upto") - F.col("n")).alias("above"))))
        width = F.expr(f"cast((cast(hi as decimal(20, 0)) - lo) div {bins} + 1 as decimal(20, 0))")
        state = stored(
            held.groupBy("id", "dim", "lo", "hi").agg(hit.alias("hit"))
            .select("id", "dim", F.greatest("lo", F.col("hi") - (F.col("hit.bin") + 1) * width + 1).cast("long").alias("lo"), (F.col("hi") - F.col("hit.bin") * width).cast("long").alias("hi"), F.col("hit.above").alias("above")),
            "thresholds",
        )
        spread = (spread - 1) // bins + 1

    def winners(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("id", kind="stable")
        s, kth = _scores(queries, rows, scale), queries["lo"].to_numpy()[:, None]
        ties = s == kth
        ties &= np.cumsum(ties, axis=1) <= k  # rows are in id order: later ties can't win
        q, r = np.nonzero((s > kth) | ties)
        return pd.DataFrame({"query_id": queries["id"].to_numpy()[q], "vec_id": rows["id"].to_numpy()[r], "score": s[q, r]})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = paired(state).applyInPandas(winners, "query_id long, vec_id long, score long")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
