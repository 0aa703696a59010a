"""Regression jobs over patient measures (``patient_measures``): feature
tables, polynomial expansions, exact least squares, a ridge path, a
polynomial-order sweep, mini-batch SGD and a comparison of the three.

Held-out rows are those with ``measure_id mod 20 < 3`` (15%), a rule on the
key alone, so every job sees the same split without coordination.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.random import uniform
from larkspur.operators import gradient as G
from larkspur.operators import linear as L
from larkspur.operators.selection import smallest_digests
from larkspur.session import work_dir
from larkspur.sources.ingest import write_load
from larkspur.sources.loaders import PATIENT_FEATURES, patient_features
from larkspur.sources.tables import read_table

SEED = 42
D = len(PATIENT_FEATURES)


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return patient_features(read_table(spark, root, "patient_measures"))[0]


def is_test(measure_id: Column) -> Column:
    return F.pmod(measure_id, F.lit(20)) < 3


def with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.when(is_test(F.col("measure_id")), "test").otherwise("train"))


def patient_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """measure_id, ten features, progression; rows with a null feature quarantined."""
    checked = patient_features(read_table(spark, root, "patient_measures"))
    return write_load(*checked, out or work_dir(spark, "patient_features"), "features")


def patient_train_test_split(spark: SparkSession, root: str, test_share: float = 0.15, seed: int = SEED, test_rows: int | None = None) -> DataFrame:
    """Seeded split by a hash of measure_id: membership never depends on order or partitioning.

    With ``test_rows``, exactly that many rows are test rows (all, if there are fewer).
    """
    if test_rows is not None:
        rows = feature_rows(spark, root)
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), "measure_id"))
        bound = smallest_digests(rows, digest, [min(test_rows, rows.count())])[0]
        return rows.select("measure_id", F.when(digest < bound, "test").otherwise("train").alias("part"))
    u = uniform(seed, "split", F.col("measure_id"))
    return feature_rows(spark, root).select("measure_id", F.when(u < test_share, "test").otherwise("train").alias("part"))


def patient_power_features(spark: SparkSession, root: str, order: int = 6) -> DataFrame:
    """bmi, bmi^2, ..., bmi^order with the progression target; rows without bmi left out."""
    m = read_table(spark, root, "patient_measures").where(F.col("bmi").isNotNull())
    powers = F.array(*[F.pow(F.col("bmi"), float(k)) for k in range(1, order + 1)])
    return m.select("measure_id", powers.alias("powers"), F.col("progression").cast("double").alias("label"))


def degree_two_products(features: Column, d: int, constant: bool) -> Column:
    """[1,] f0..f(d-1), then fi * fj for i <= j ordered by i then j."""
    items = ([F.lit(1.0)] if constant else []) + [features[i] for i in range(d)]
    items += [features[i] * features[j] for i in range(d) for j in range(i, d)]
    return F.array(*items)


def patient_polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """All monomials of the ten features up to degree two, constant first (66 values)."""
    rows = feature_rows(spark, root)
    return rows.select("measure_id", degree_two_products(F.col("features"), D, constant=True).alias("features"))


def _fit_exact(rows: DataFrame) -> tuple[np.ndarray, float, L.Moments, L.Moments]:
    train, test = rows.where(~is_test(F.col("measure_id"))), rows.where(is_test(F.col("measure_id")))
    centre = L.feature_means(train, "features", "label", D)
    m_train = L.moments(train, "features", "label", D, centre)
    m_test = L.moments(test, "features", "label", D, centre)
    w, b = L.solve_ridge(m_train, 0.0)
    return w, b, m_train, m_test


def patient_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weights (bias last) with train and test RMSE."""
    w, b, m_train, m_test = _fit_exact(feature_rows(spark, root))
    weights = list(map(float, w)) + [float(b)]
    tr, te = L.rmse(m_train, w, b), L.rmse(m_test, w, b)
    return spark.createDataFrame(
        [(i, v, tr, te) for i, v in enumerate(weights)], "index int, weight double, train_rmse double, test_rmse double"
    )


def patient_learning_curve(spark: SparkSession, root: str, smallest: int = 100) -> DataFrame:
    """Training and test RMSE of the least-squares fit as its training rows double, up to all of them.

    Rows join the fit in the order of a digest of their id, so larger fits include smaller
    ones.  Each row is read once for all sizes: its moments count from the size it joins at.
    """
    rows = feature_rows(spark, root)
    train, test = rows.where(~is_test(F.col("measure_id"))), rows.where(is_test(F.col("measure_id")))
    sizes, n = [], train.count()
    while smallest * 2 ** len(sizes) < n:
        sizes.append(smallest * 2 ** len(sizes))
    digest = F.md5(F.col("measure_id").cast("string"))
    joins = sum(((digest >= bound).cast("int") for bound in smallest_digests(train, digest, sizes)), F.lit(0))
    centre = L.feature_means(train, "features", "label", D)
    steps = L.moments_by(train.withColumn("step", joins), "step", "features", "label", D, centre)
    m_test = L.moments(test, "features", "label", D, centre)
    curve, fitted = [], None
    for step in sorted(steps):
        fitted = steps[step] if fitted is None else fitted + steps[step]
        w, b = L.solve_ridge(fitted, 0.0)
        curve.append((fitted.n, L.rmse(fitted, w, b), L.rmse(m_test, w, b) if m_test.n else None))
    return spark.createDataFrame(curve, "n_train long, train_rmse double, test_rmse double")


def ridge_alphas(count: int = 500, lo: float = 0.01, hi: float = 10.0) -> np.ndarray:
    return np.geomspace(lo, hi, count)


def _ridge_path(rows: DataFrame) -> list[tuple[int, float, float]]:
    _, _, m_train, m_test = _fit_exact(rows)
    out = []
    for i, alpha in enumerate(ridge_alphas()):
        w, b = L.solve_ridge(m_train, float(alpha))
        out.append((i, float(alpha), L.rmse(m_test, w, b)))
    return out


def patient_ridge_path(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of 500 ridge penalties from one pass of moments; the first minimum is best."""
    path = _ridge_path(feature_rows(spark, root))
    best = min(range(len(path)), key=lambda i: (path[i][2], i))
    return spark.createDataFrame(
        [(i, a, r, i == best) for i, a, r in path], "alpha_index int, alpha double, test_rmse double, best boolean"
    )


def patient_degree_sweep(spark: SparkSession, root: str, max_order: int = 6) -> DataFrame:
    """Train and test RMSE of polynomial fits of progression on bmi, orders 1 to 6.

    bmi is standardised with training statistics before taking powers; the
    fitted functions are the same polynomials, with far better conditioning.
    """
    rows = patient_power_features(spark, root, 1).select("measure_id", F.col("powers")[0].alias("bmi"), "label")
    train = rows.where(~is_test(F.col("measure_id")))
    mean, std = train.agg(F.avg("bmi"), F.stddev_pop("bmi")).first()
    z = (F.col("bmi") - F.lit(mean)) / F.lit(std or 1.0)
    zp = rows.select("measure_id", F.array(*[F.pow(z, float(k)) for k in range(1, max_order + 1)]).alias("features"), "label")
    tr_rows, te_rows = zp.where(~is_test(F.col("measure_id"))), zp.where(is_test(F.col("measure_id")))
    centre = L.feature_means(tr_rows, "features", "label", max_order)
    m_tr = L.moments(tr_rows, "features", "label", max_order, centre)
    m_te = L.moments(te_rows, "features", "label", max_order, centre)
    out = []
    for k in range(1, max_order + 1):
        sub_tr, sub_te = _leading(m_tr, k), _leading(m_te, k)
        w, b = L.solve_ridge(sub_tr, 0.0)
        out.append((k, L.rmse(sub_tr, w, b), L.rmse(sub_te, w, b)))
    return spark.createDataFrame(out, "order int, train_rmse double, test_rmse double")


def _leading(m: L.Moments, k: int) -> L.Moments:
    return L.Moments(m.n, m.cx[:k], m.cy, m.xx[:k, :k], m.xy[:k], m.yy, m.sx[:k], m.sy)


def standardised(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Features scaled by training means and population deviations (0 where the deviation is 0)."""
    stats = train.agg(*[F.avg(F.col("features")[i]) for i in range(D)], *[F.stddev_pop(F.col("features")[i]) for i in range(D)]).first()
    means, stds = list(stats[:D]), list(stats[D:])
    scaled = [
        F.lit(0.0) if not stds[i] else (F.col("features")[i] - F.lit(means[i])) / F.lit(stds[i]) for i in range(D)
    ]
    return rows.withColumn("scaled", F.array(*scaled))


def patient_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Training-fitted standardisation applied to every row."""
    rows = feature_rows(spark, root)
    return standardised(rows, rows.where(~is_test(F.col("measure_id")))).select("measure_id", "scaled")


def patient_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Mean vector and population covariance of the ten features (all rows)."""
    rows = feature_rows(spark, root)
    f = F.col("features")
    aggs = [F.avg(f[i]).alias(f"m{i}") for i in range(D)]
    aggs += [F.covar_pop(f[i], f[j]).alias(f"c{i}_{j}") for i in range(D) for j in range(i, D)]
    stats = rows.agg(*aggs).first()
    out = []
    for i in range(D):
        for j in range(D):
            a, b = min(i, j), max(i, j)
            out.append((i, j, float(stats[f"m{i}"]), float(stats[f"c{a}_{b}"])))
    return spark.createDataFrame(out, "i int, j int, mean_i double, covariance double")


def sgd_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = with_part(feature_rows(spark, root))
    scaled = standardised(rows, rows.where(F.col("part") == "train"))
    return scaled.select("measure_id", F.concat("scaled", F.array(F.lit(1.0))).alias("x"), "label", "part")


def fit_sgd_regression(spark: SparkSession, root: str, epochs: int = 50):
    cfg = G.SGDConfig(epochs=epochs, batch_size=10, lr=0.01, seed=SEED)
    return G.train(sgd_rows(spark, root), G.LinearRegression(), cfg, id_col="measure_id", features="x", split="part")


def patient_sgd_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mini-batch SGD on standardised features: train and test RMSE after every epoch; weights saved."""
    params, hist = fit_sgd_regression(spark, root)
    out = out or work_dir(spark, "patient_sgd")
    spark.createDataFrame([(i, float(v)) for i, v in enumerate(params[0])], "index int, weight double").write.mode(
        "overwrite").parquet(f"{out}/weights")
    hist["rmse"] = np.sqrt(hist["sq_error"] / hist["n"])
    pivot = hist.pivot(index="epoch", columns="split", values="rmse").reset_index()
    rows = [(int(e), float(tr), float(te)) for e, tr, te in zip(pivot["epoch"], pivot["train"], pivot["test"])]
    return spark.createDataFrame(rows, "epoch int, train_rmse double, test_rmse double")


def patient_compare_regressors(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of least squares, the best ridge penalty and SGD, scored in one pass over the test rows."""
    rows = feature_rows(spark, root)
    w_ls, b_ls, m_train, _ = _fit_exact(rows)
    path = _ridge_path(rows)
    best_alpha = min(path, key=lambda r: (r[2], r[0]))[1]
    w_r, b_r = L.solve_ridge(m_train, best_alpha)
    params, _ = fit_sgd_regression(spark, root)
    # SGD works on standardised features with the bias last.
    train = rows.where(~is_test(F.col("measure_id")))
    test = standardised(with_part(rows).where(F.col("part") == "test"), train)
    w_s = params[0]
    x = F.col("features")
    preds = test.select(
        "label",
        L.predict(x, w_ls, b_ls).alias("least_squares"),
        L.predict(x, w_r, b_r).alias("ridge"),
        L.predict(F.col("scaled"), w_s[:-1], float(w_s[-1])).alias("sgd"),
    )
    long = preds.unpivot("label", ["least_squares", "ridge", "sgd"], "model", "pred")
    return long.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("pred") - F.col("label"), 2))).alias("test_rmse"),
    )


PATIENT_POLYNOMIAL_FEATURES_SQL = """
SELECT measure_id, [1.0, age, sex, bmi, bp, s1, s2, s3, s4, s5, s6,
  age*age, age*sex, age*bmi, age*bp, age*s1, age*s2, age*s3, age*s4, age*s5, age*s6,
  sex*sex, sex*bmi, sex*bp, sex*s1, sex*s2, sex*s3, sex*s4, sex*s5, sex*s6,
  bmi*bmi, bmi*bp, bmi*s1, bmi*s2, bmi*s3, bmi*s4, bmi*s5, bmi*s6,
  bp*bp, bp*s1, bp*s2, bp*s3, bp*s4, bp*s5, bp*s6,
  s1*s1, s1*s2, s1*s3, s1*s4, s1*s5, s1*s6, s2*s2, s2*s3, s2*s4, s2*s5, s2*s6,
  s3*s3, s3*s4, s3*s5, s3*s6, s4*s4, s4*s5, s4*s6, s5*s5, s5*s6, s6*s6] AS features
FROM patient_measures
WHERE age IS NOT NULL AND sex IS NOT NULL AND bmi IS NOT NULL AND bp IS NOT NULL AND s1 IS NOT NULL
  AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL AND s5 IS NOT NULL AND s6 IS NOT NULL
"""

PATIENT_TRAIN_TEST_SPLIT_SQL = """
SELECT measure_id,
  CASE WHEN ((('0x' || substr(md5(concat_ws(':', '42', 'split', CAST(measure_id AS VARCHAR))), 1, 13))::BIGINT + 0.5)
             / 4503599627370496.0) < 0.15 THEN 'test' ELSE 'train' END AS part
FROM patient_measures
WHERE age IS NOT NULL AND sex IS NOT NULL AND bmi IS NOT NULL AND bp IS NOT NULL AND s1 IS NOT NULL
  AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL AND s5 IS NOT NULL AND s6 IS NOT NULL
"""
