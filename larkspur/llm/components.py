"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked node: columns ``node``, ``component``.

    ``links`` has two bigint columns ``a`` and ``b``.  Alternates large-star and
    small-star steps: every node's neighbours are re-linked to the smallest of
    them, so links never outnumber the input and paths shrink quickly.  Nodes
    without links, self-links and links with a null end return no row.
    """
    edges = stored(_downwards(links), "links")
    before = _state(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        floor = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(floor, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(_downwards(small), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()


def _downwards(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())


def smallest_linked(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread the smallest id over a block of links, given as a matrix of rows by columns."""
    top = np.iinfo(np.int64).max
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], top).min(axis=0, initial=top))
        new_rows = np.minimum(rows, np.where(linked, new_columns[None, :], top).min(axis=1, initial=top))
        if (new_columns == columns).all() and (new_rows == rows).all():
            return rows, columns
        rows, columns = new_rows, new_columns
