"""Near-duplicate vectors by an exact range join in metric cells.

Unit vectors with cosine c lie at distance sqrt(2 - 2c), so a cosine limit is a
radius.  A bounded sample of pivots splits the vectors of each label into cells;
by the triangle inequality a vector can only have a partner in another cell if
that cell's pivot is at most two radii farther than its own, and it is copied
there.  Every vector then meets all its partners in its home cell, and cells
(large ones in blocks) are joined independently.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components, smallest_linked
from larkspur.llm.storage import stored
from larkspur.llm.vectors import unit_rows, usable
from larkspur.sources.tables import read_table

CELL_ROWS = 4_000
MAX_PIVOTS = 2_048
_SLACK = 1e-9


def _pivots(rows: DataFrame, cell_rows: int, max_pivots: int) -> dict:
    """A hash sample of at most ``max_pivots`` vectors, by label and length."""
    n = rows.count()
    share = min(1.0 / cell_rows, max_pivots / max(1, 2 * n))
    chosen = rows.where(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(max_pivots).toPandas()
    return {key: unit_rows(part["vec"]) for key, part in chosen.groupby(["label", "dim"])}


def _cells(pivots: dict, radius: float):
    """For each vector its home cell, and the cells that may hold partners of it."""

    def assign(batches):
        for batch in batches:
            for key, part in batch.groupby(["label", "dim"]):
                centres = pivots.get(key)
                if centres is None:
                    yield part.assign(cell=0, home=True)
                    continue
                x = unit_rows(part["vec"])
                far = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * x @ centres.T))
                near = far.argmin(axis=1)
                own = far[np.arange(len(x)), near][:, None]
                apart = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * centres @ centres.T))[near]
                # The distance to the plane between two pivots bounds it from below as well.
                plane = (far**2 - own**2) / np.maximum(2.0 * apart, _SLACK)
                reach = (far <= own + 2 * radius + _SLACK) & (plane <= radius + 1e-6)
                reach[np.arange(len(x)), near] = True
                row, cell = np.nonzero(reach)
                yield part.iloc[row].assign(cell=cell, home=cell == near[row])

    return assign


def _join_block(threshold: float):
    """Count each home vector's partners in one block and group linked vectors."""

    def join(part: pd.DataFrame) -> pd.DataFrame:
        left, right = part[part["home"] & part["left"]], part[~part["left"]]
        empty = pd.DataFrame({"rep": [], "links": [], "root": []})
        if not len(left) or not len(right):
            return empty
        l_id, r_id = left["rep"].to_numpy(), right["rep"].to_numpy()
        same = l_id[:, None] == r_id[None, :]
        close = (unit_rows(left["vec"]) @ unit_rows(right["vec"]).T >= threshold) & ~same
        links = close @ right["copies"].to_numpy()
        some_l, some_r = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        if not len(some_l):
            return empty
        close, l_id, r_id, links = close[np.ix_(some_l, some_r)], l_id[some_l], r_id[some_r], links[some_l]
        l_root, r_root = smallest_linked(close, l_id, r_id)
        return pd.DataFrame({"rep": np.concatenate([l_id, r_id]), "links": np.concatenate([links, 0 * r_id]), "root": np.concatenate([l_root, r_root])})

    return join


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    label_col: str = "label",
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked when their labels are equal and not null and their cosine
    is at least ``threshold``.  Null, empty and zero vectors, vectors with null or
    non-finite components, and rows without an id link with nothing and stay.
    Exact repeats of a row (id, label and vector) are one vector; equal vectors
    under different ids are linked.  Only the three named columns are read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vec_col).alias("vec")).distinct()
    rows = stored(rows, "vectors")
    linked = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vec") & F.exists("vec", lambda x: x != 0)
    reps = stored(
        rows.where(linked).groupBy("label", "vec").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")).withColumn("dim", F.size("vec")),
        "classes",
    )
    radius = math.sqrt(2.0 - 2.0 * threshold)
    schema = reps.select("*", F.lit(0).cast("long").alias("cell"), F.lit(True).alias("home")).schema
    placed = stored(reps.mapInPandas(_cells(_pivots(reps, cell_rows, max_pivots), radius), schema), "cells")
    cell = ["label", "dim", "cell"]
    sizes = placed.groupBy(cell).agg(F.ceil(F.sum(F.col("home").cast("long")) / cell_rows).alias("n_left"), F.ceil(F.count(F.lit(1)) / cell_rows).alias("n_right"))
    sized = placed.join(sizes, cell)
    spot = lambda n: F.pmod(F.xxhash64("rep"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    kept = [*cell, "rep", "copies", "vec", "home"]
    left = sized.where("home").select(*kept, F.lit(True).alias("left"), spot("n_left").alias("i"), every("n_right").alias("j"))
    right = sized.where("n_left > 0").select(*kept, F.lit(False).alias("left"), every("n_left").alias("i"), spot("n_right").alias("j"))
    found = stored(left.unionByName(right).groupBy(*cell, "i", "j").applyInPandas(_join_block(threshold), "rep long, links long, root long"), "links")
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (
        reps.join(links, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    tied = rows.where(linked).join(classes, ["label", "vec"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~linked).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return tied.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within their labels."""
    return link_vectors(read_table(spark, root, "embeddings"))
