import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.functions.random import poisson_one, uniform, uniform_sql
from larkspur.operators import metrics as M
from larkspur.operators.resample import bootstrap_sums, permutation_sums, value_groups


def test_f_beta_worked_example(spark):
    df = spark.createDataFrame([(6, 2, 4)], "tp int, fp int, fn int")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    row = df.select(*[M.f_beta(tp, fp, fn, b) for b in (0.0, 1.0, 2.0)]).first()
    assert row[0] == pytest.approx(0.75) and row[1] == pytest.approx(2 / 3) and row[2] == pytest.approx(0.625)


def test_macro_f1_is_unweighted(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0)], "a int, p int")
    row = M.macro_f1(df, "a", "p").first()
    assert row["n"] == 4 and row["accuracy"] == pytest.approx(0.75)
    assert row["macro_f1"] == pytest.approx(0.428571, abs=1e-6)


def test_impurities_weighted_by_size(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    row = M.class_impurity(df).first()
    assert row["gini"] == pytest.approx(1.5) and row["entropy"] == pytest.approx(2.249341, abs=1e-6)
    assert row["majority"] == 0


def test_percentiles_interpolate_like_numpy(spark):
    df = spark.createDataFrame([(v,) for v in (3, 1, 1, 3, 9)], "v int")
    got = {r["p"]: r["value"] for r in M.percentiles(df, "v").collect()}
    assert got[2.5] == pytest.approx(1.0) and got[97.5] == pytest.approx(8.4)
    assert got[50.0] == pytest.approx(np.percentile([3, 1, 1, 3, 9], 50))


def test_histogram_puts_maximum_in_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0, 0, 5, 10)], "v int")
    rows = sorted(M.histogram(df, "v", bins=10).collect())
    assert len(rows) == 10 and rows[0]["count"] == 2 and rows[5]["count"] == 1 and rows[9]["count"] == 1
    assert sum(r["percent"] for r in rows) == pytest.approx(100.0)


def test_histogram_of_a_constant_is_one_bin(spark):
    df = spark.createDataFrame([(7,), (7,)], "v int")
    rows = sorted(M.histogram(df, "v", bins=10).collect())
    assert rows[0]["count"] == 2 and all(r["count"] == 0 for r in rows[1:])


def test_pearson_is_null_for_a_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert df.agg(M.pearson(F.col("x"), F.col("y"))).first()[0] is None


def test_hash_uniform_matches_duckdb(spark):
    import duckdb

    ids = [1, 7, 123456789]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    ours = [r[0] for r in df.orderBy("id").select(uniform(42, "split", F.col("id"))).collect()]
    duck = duckdb.sql(f"SELECT {uniform_sql(42, 'split', 'id')} FROM (SELECT unnest({ids}) AS id) ORDER BY id").fetchall()
    assert ours == [r[0] for r in duck]
    assert 0.0 < min(ours) and max(ours) < 1.0


def test_poisson_weights_have_mean_one(spark):
    df = spark.range(20000).select(poisson_one(uniform(1, "p", F.col("id"))).alias("k"))
    mean, var = df.agg(F.avg("k"), F.var_pop("k")).first()
    assert abs(mean - 1.0) < 0.03 and abs(var - 1.0) < 0.05


@pytest.mark.parametrize("block_groups", [20_000, 7])
def test_bootstrap_draws_n_rows_like_single_draws(spark, block_groups):
    values = np.random.default_rng(5).integers(0, 40, 900)
    base = spark.createDataFrame([(int(v), int(v) % 3) for v in values], "v int, w int")
    draw = lambda df: sorted(map(tuple, bootstrap_sums(value_groups(df, ["v", "w"]), ["v", "w"], 400, 3, block_groups=block_groups).collect()))
    got = draw(base.repartition(1))
    assert got == draw(base.repartition(7))
    assert len(got) == 400 and all(r[1] == 900 for r in got)
    single = np.random.default_rng(6).choice(values, (4000, 900)).mean(axis=1)
    ours = np.array([r[2] / r[1] for r in got])
    assert abs(ours.mean() - single.mean()) < 4 * single.std() / 20
    assert ours.std() == pytest.approx(single.std(), rel=0.15)


def test_permutations_mix_both_columns_fairly(spark):
    rows = [(1, 0)] * 300 + [(0, 1)] * 100 + [(1, 1)] * 50 + [(0, 0)] * 50
    groups = value_groups(spark.createDataFrame(rows, "a int, b int"), ["a", "b"])
    totals = np.array([r["total"] for r in permutation_sums(groups, "a", "b", 500, 1).collect()])
    assert len(totals) == 500 and abs(totals.mean() - 250) < 2 and totals.std() == pytest.approx(10, rel=0.15)


def test_resampling_no_rows_gives_no_replicates(spark):
    groups = value_groups(spark.createDataFrame([], "a int, b int"), ["a", "b"])
    assert bootstrap_sums(groups, ["a", "b"], 5, 1).count() == permutation_sums(groups, "a", "b", 5, 1).count() == 0
