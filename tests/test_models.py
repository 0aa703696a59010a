import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from larkspur.operators import linear as L
from larkspur.operators import trees as TR


def _line(spark):
    return spark.createDataFrame([(i, [float(i)], 2.0 * i + 1.0) for i in range(4)], "id long, features array<double>, label double")


def test_least_squares_and_ridge_worked_example(spark):
    df = _line(spark)
    m = L.moments(df, "features", "label", 1, L.feature_means(df, "features", "label", 1))
    w, b = L.solve_ridge(m, 0.0)
    assert w[0] == pytest.approx(2.0) and b == pytest.approx(1.0) and L.rmse(m, w, b) == pytest.approx(0.0, abs=1e-9)
    w, b = L.solve_ridge(m, 5.0)
    assert w[0] == pytest.approx(1.0) and b == pytest.approx(2.5)


def test_root_split_counts_match_brute_force(spark):
    rows = [(i, [float(i % 4), float(i % 3)], i % 2) for i in range(12)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label int").withColumn("r", F.lit(0))
    got = {(r["feature"], r["threshold"]): (r["left_0"], r["left_1"], r["right_0"], r["right_1"])
           for r in TR.split_candidates(df, ["r"]).collect()}
    for f in range(2):
        values = sorted({row[1][f] for row in rows})
        for a, b in zip(values, values[1:]):
            t = (a + b) / 2
            left = [row[2] for row in rows if row[1][f] <= t]
            right = [row[2] for row in rows if row[1][f] > t]
            assert got[(f, t)] == (left.count(0), left.count(1), right.count(0), right.count(1))


def test_best_first_tree_separates_a_pure_split(spark):
    rows = [(i, [float(i), float(i % 2)], int(i >= 5)) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, features array<double>, label int")
    nodes = TR.grow_best_first(df, max_leaves=7)
    root = nodes[0]
    assert root.feature == 0 and root.threshold == 4.5 and len(nodes) == 3
    assert all(n.impurity == 0 for n in nodes[1:])


def test_singular_least_squares_takes_the_smallest_weights_and_bias(spark):
    x = [[1.0, 2.0], [2.0, 3.0], [4.0, 5.0], [7.0, 8.0]]  # the second column is the first plus one
    y = [3.0, 4.0, 7.0, 9.0]
    df = spark.createDataFrame(list(zip(x, y, strict=True)), "x array<double>, y double")
    w, b = L.solve_ridge(L.moments(df, "x", "y", 2, L.feature_means(df, "x", "y", 2)))
    best = np.linalg.lstsq(np.column_stack([x, np.ones(4)]), np.array(y), rcond=None)[0]
    assert np.allclose([*w, b], best)
