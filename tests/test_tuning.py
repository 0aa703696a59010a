"""Polynomial features, the side-by-side logistic trainer, grid stopping and seeded blobs."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from larkspur.sources.synthetic import blob_centres, scatter_around_centres


def test_blobs_are_seeded_and_one_per_row(spark):
    ids = spark.range(0, 3000).withColumnRenamed("id", "row_id")
    a = scatter_around_centres(ids, "row_id", k=4, dim=3, seed=7, spread=0.5)
    b = scatter_around_centres(ids.repartition(5), "row_id", k=4, dim=3, seed=7, spread=0.5)
    assert a.count() == 3000
    assert sorted(a.collect()) == sorted(b.collect())
    centres = blob_centres(4, 3, 7)
    means = {r["centre"]: r["m"] for r in a.groupBy("centre").agg(
        F.array(*[F.avg(F.col("x")[j]) for j in range(3)]).alias("m")).collect()}
    assert set(means) == {0, 1, 2, 3}
    for c, m in means.items():
        assert np.allclose(m, centres[c], atol=0.1)


def test_random_seeds_are_distinct_rows(spark):
    from larkspur.operators.cluster import random_seeds

    df = spark.createDataFrame([(i, [float(i), float(-i)]) for i in range(50)], "id long, features array<double>")
    seeds = random_seeds(df, 5, seed=3)
    assert seeds.shape == (5, 2) and len({tuple(r) for r in seeds}) == 5
    assert np.array_equal(seeds, random_seeds(df.repartition(4), 5, seed=3))


def test_generators_follow_their_input_rows(spark):
    from larkspur.sources.synthetic import labelled_points, regression_targets

    ids = spark.range(0, 2000).withColumnRenamed("id", "rid")
    sine = regression_targets(ids, "rid", shape="sine", noise=0.2, seed=1)
    assert sine.count() == 2000
    resid = sine.select((F.col("label") - F.sin(F.col("features")[0])).alias("r")).agg(F.stddev("r")).first()[0]
    assert abs(resid - 0.2) < 0.02
    points = labelled_points(ids, "rid", d=2, classes=3, seed=1)
    assert {r["label"] for r in points.select("label").distinct().collect()} == {0, 1, 2}
    assert sorted(points.collect()) == sorted(labelled_points(ids.repartition(3), "rid", d=2, classes=3, seed=1).collect())
