"""k-means with k-means++ seeding over array features.

Seeding draws each new centre with probability proportional to D^2 by the
exponential-key method (Efraimidis and Spirakis, 2006): every row gets the
key -ln(u) / D^2 from its own seeded uniform and the minimum key wins, so a
draw is one distributed pass with a ``min`` aggregate. Lloyd steps assign
rows with NumPy in Arrow batches and average per cluster with MLlib's
Summarizer; only the k centres return to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.random import uniform
from larkspur.operators.decomposition import nearest_centres


def random_seeds(df: DataFrame, k: int, seed: int, id_col: str = "id", features: str = "features") -> np.ndarray:
    """``k`` distinct rows chosen uniformly at random as centres: the k smallest seeded keys (a bounded top-k)."""
    key = uniform(seed, "kmeans_random", F.col(id_col))
    rows = df.select(features, key.alias("_u"), id_col).orderBy("_u", id_col).limit(k).collect()
    return np.stack([np.asarray(r[features], dtype=float) for r in rows])


def kmeans_pp_seeds(df: DataFrame, k: int, seed: int, id_col: str = "id", features: str = "features") -> np.ndarray:
    first = df.select(F.min_by(F.col(features), uniform(seed, "kmeans_first", F.col(id_col)))).first()[0]
    centres = [np.asarray(first, dtype=float)]
    for c in range(1, k):
        dist = nearest_centres(df, features, np.stack(centres), [id_col])
        key = -F.ln(uniform(seed, "kmeans_pp", F.lit(c), F.col(id_col))) / F.col("d2")
        chosen_id = dist.where(F.col("d2") > 0).select(F.min_by(F.col(id_col), key)).first()[0]
        if chosen_id is None:
            break
        row = df.where(F.col(id_col) == chosen_id).select(features).first()[0]
        centres.append(np.asarray(row, dtype=float))
    return np.stack(centres)


def lloyd(df: DataFrame, centres: np.ndarray, iterations: int, id_col: str = "id", features: str = "features"):
    """Fixed number of Lloyd steps; returns (assignments of the last step, centres after it)."""
    assigned = None
    for _ in range(iterations):
        assigned = nearest_centres(df, features, centres, [id_col, features])
        means = assigned.groupBy("cluster").agg(Summarizer.mean(array_to_vector(F.col(features))).alias("m")).collect()
        updated = centres.copy()
        for r in means:
            updated[r["cluster"]] = r["m"].toArray()
        centres = updated
    return assigned.select(id_col, "cluster"), centres


def _row_draws(ids: np.ndarray, *key: int) -> np.ndarray:
    """A uniform draw in (0, 1) for each id, fixed by the key."""
    x = ids.astype(np.int64).view(np.uint64) + np.random.SeedSequence(key).generate_state(1, np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2.0**53 + 2.0**-54


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _next_centres(chosen: list[dict], seed: int, spread_out: bool):
    """For each start, the row of a batch with the smallest exponential key."""

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            ids, x = batch["id"].to_numpy(), np.stack(batch["x"].to_numpy())
            for start, rows in enumerate(chosen):
                weight = (~np.isin(ids, list(rows))).astype(float)
                if spread_out and rows:
                    weight *= _squared_distances(x, np.array(list(rows.values()))).min(axis=1)
                with np.errstate(divide="ignore"):
                    key = -np.log(_row_draws(ids, seed, start, len(rows))) / weight
                i = int(key.argmin())
                if np.isfinite(key[i]):
                    yield pd.DataFrame({"start": [start], "key": [key[i]], "id": [ids[i]], "x": [x[i]]})

    return run


def draw_starts(df: DataFrame, k: int, starts: int, seed: int, spread_out: bool, id_col: str = "id", features: str = "features") -> np.ndarray:
    """``starts`` sets of ``k`` distinct rows as centres, all drawn in the same ``k`` passes: starts x k x dimensions.

    Rows are drawn uniformly or, with ``spread_out``, in proportion to the squared distance from the centres drawn
    before (k-means++). Where rows run out, a set repeats its first centre; without rows the result is empty.
    """
    chosen: list[dict] = [{} for _ in range(starts)]
    rows = df.select(F.col(id_col).alias("id"), F.col(features).alias("x"))
    for _ in range(k):
        found = rows.mapInPandas(_next_centres(chosen, seed, spread_out), "start int, key double, id long, x array<double>")
        for r in found.groupBy("start").agg(F.min(F.struct("key", "id", "x")).alias("best")).collect():
            chosen[r["start"]][r["best"]["id"]] = r["best"]["x"]
    if not chosen[0]:
        return np.zeros((starts, 0, 0))
    sets = [list(c.values()) for c in chosen]
    return np.array([s + s[:1] * (k - len(s)) for s in sets])


def _cluster_sums(centres: np.ndarray):
    """Per start and cluster of a batch: number and sum of its rows, and their squared distances."""

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            for start, own in enumerate(centres):
                far = _squared_distances(x, own)
                near = far.argmin(axis=1)
                n = np.bincount(near, minlength=len(own))
                sums = np.stack([np.bincount(near, column, len(own)) for column in x.T], axis=1)
                yield pd.DataFrame({"start": start, "cluster": np.arange(len(own)), "n": n, "sums": list(sums),
                                    "cost": np.bincount(near, far.min(axis=1), len(own))})

    return run


def lloyd_starts(df: DataFrame, centres: np.ndarray, iterations: int, features: str = "features") -> tuple[np.ndarray, np.ndarray]:
    """Lloyd steps from many starts in the same passes; the last centres and, per start, their cost.

    The cost is the mean squared distance of a row to its nearest centre. A centre without rows stays where it is.
    """
    rows = df.select(F.col(features).alias("x"))
    for step in range(iterations + 1):
        parts = rows.mapInPandas(_cluster_sums(centres), "start int, cluster int, n long, sums array<double>, cost double")
        total = parts.groupBy("start", "cluster").agg(
            F.sum("n").alias("n"), Summarizer.sum(array_to_vector("sums")).alias("sums"), F.sum("cost").alias("cost")).collect()
        if step == iterations:
            cost, n = np.zeros(len(centres)), np.zeros(len(centres))
            for r in total:
                cost[r["start"]] += r["cost"]
                n[r["start"]] += r["n"]
            return centres, cost / np.maximum(1, n)
        centres = centres.copy()
        for r in total:
            if r["n"]:
                centres[r["start"], r["cluster"]] = r["sums"].toArray() / r["n"]
