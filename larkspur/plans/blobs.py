"""Clustering input of any size: seeded Gaussian blobs with one point per digit image."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from larkspur.operators.cluster import draw_starts, lloyd_starts
from larkspur.sources.synthetic import blob_centres, scatter_around_centres
from larkspur.sources.tables import read_table


def synthetic_blobs(spark: SparkSession, root: str, k: int = 5, dim: int = 2, seed: int = 42) -> DataFrame:
    """point_id (the image id), centre, x: points around ``k`` seeded centres, as many as there are images."""
    ids = read_table(spark, root, "digit_images").select("image_id")
    return scatter_around_centres(ids, "image_id", k=k, dim=dim, seed=seed)


def blob_kmeans(spark: SparkSession, root: str, k: int = 5, dim: int = 2, starts: int = 10, steps: int = 5, seed: int = 42) -> DataFrame:
    """How closely k-means recovers the known centres of :func:`synthetic_blobs`, for both ways of seeding.

    Of ``starts`` seeded starts of ``steps`` Lloyd steps, the one with the lowest cost counts. One row per seeding
    and known centre, with the nearest centre found; without points there are no rows.
    """
    points = synthetic_blobs(spark, root, k, dim, seed).select("point_id", "x").persist()
    known = blob_centres(k, dim, seed)
    known_cost = lloyd_starts(points, known[None], 0, "x")[1][0]
    rows = []
    for seeding in ("random", "kmeans++"):
        drawn = draw_starts(points, k, starts, seed, seeding == "kmeans++", "point_id", "x")
        if not drawn.size:
            break
        centres, costs = lloyd_starts(points, drawn, steps, "x")
        best = int(costs.argmin())
        for i, centre in enumerate(known):
            far = np.linalg.norm(centres[best] - centre, axis=1)
            rows.append((seeding, i, centre.tolist(), centres[best][far.argmin()].tolist(), float(far.min()), float(costs[best]), float(known_cost)))
    points.unpersist()
    return spark.createDataFrame(
        rows, "seeding string, centre int, known array<double>, found array<double>, distance double, found_cost double, known_cost double")
