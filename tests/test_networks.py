import hashlib

import numpy as np

from larkspur.operators.drift import column_drift
from larkspur.plans import patients

ROWS = "key string, id long, cols array<long>, vals array<float>, labels array<int>"


def test_learning_curve_ends_at_the_fit_of_all_rows(spark, small):
    curve = sorted(patients.patient_learning_curve(spark, small, smallest=10).collect())
    fit = patients.patient_linear_regression(spark, small).first()
    assert [r["n_train"] for r in curve[:-1]] == [10 * 2**i for i in range(len(curve) - 1)]
    assert abs(curve[-1]["train_rmse"] - fit["train_rmse"]) < 1e-6 and abs(curve[-1]["test_rmse"] - fit["test_rmse"]) < 1e-6
    split = patients.patient_train_test_split(spark, small, test_rows=17)
    assert split.where("part = 'test'").count() == 17 and split.count() > 17


def test_drift_of_an_empty_delivery_has_no_distance(spark):
    known = spark.createDataFrame([(0, 1.5), (1, 2.5)], "b int, x double")
    rows = {r["column"]: r for r in column_drift(known, known.limit(0), ["b"], ["x"]).collect()}
    assert (rows["x"]["n_known"], rows["x"]["n_new"], rows["x"]["mean_known"], rows["x"]["mean_new"], rows["x"]["distance"]) == (2, 0, 2.0, None, None)
    assert rows["b"]["unseen"] == 0 and rows["x"]["unseen"] is None
