"""Jobs over rated corrections (``edit_ratings``): how well does a corrector's
edit-level precision, recall and F-beta track human quality ratings?

Per rating: TP = predicted_correct, FP = predicted_edits - predicted_correct,
FN = gold_edits - predicted_correct. Scores are pooled: counts are summed
first and ratios taken last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.operators import metrics as M
from larkspur.operators.resample import bootstrap_sums, value_groups
from larkspur.session import work_dir
from larkspur.sources.ingest import upsert_by_key
from larkspur.sources.loaders import edit_ratings_checked
from larkspur.sources.tables import read_table

SEED = 42


def _tp():
    return F.col("predicted_correct")


def _fp():
    return F.col("predicted_edits") - F.col("predicted_correct")


def _fn():
    return F.col("gold_edits") - F.col("predicted_correct")


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ratings that obey the count rules."""
    return edit_ratings_checked(read_table(spark, root, "edit_ratings"))[0]


def ingest_edit_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert valid ratings by rating_id into a Parquet table; quarantine the rest."""
    out = out or work_dir(spark, "edit_ratings")
    valid, bad = edit_ratings_checked(read_table(spark, root, "edit_ratings"))
    upsert_by_key(spark, bad, f"{out}/quarantine", "rating_id")
    return upsert_by_key(spark, valid, f"{out}/table", "rating_id")


def _pooled(df: DataFrame, *group: str) -> DataFrame:
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_tp()).cast("bigint").alias("tp"),
        F.sum(_fp()).cast("bigint").alias("fp"),
        F.sum(_fn()).cast("bigint").alias("fn"),
        F.avg("human_rating").alias("mean_rating"),
    )


def edit_confusion_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pooled TP, FP, FN with precision, recall and F1 over all valid ratings."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return _pooled(valid_ratings(spark, root)).select(
        "n", "tp", "fp", "fn",
        M.ratio(tp, tp + fp).alias("precision"),
        M.ratio(tp, tp + fn).alias("recall"),
        M.f1(tp, fp, fn).alias("f1"),
    )


def edit_fbeta_by_annotator(spark: SparkSession, root: str) -> DataFrame:
    """Pooled F0.5, F1 and F2 of the corrector per annotator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return _pooled(valid_ratings(spark, root), "annotator_id").select(
        "annotator_id", "n", "tp", "fp", "fn",
        M.f_beta(tp, fp, fn, 0.5).alias("f05"),
        M.f_beta(tp, fp, fn, 1.0).alias("f1"),
        M.f_beta(tp, fp, fn, 2.0).alias("f2"),
        "mean_rating",
    )


def edit_rating_pearson(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of per-sentence F1 (1 when there is nothing to do) with the human rating."""
    den = F.lit(2.0) * _tp() + _fp() + _fn()
    sentence_f1 = F.when(den == 0, F.lit(1.0)).otherwise(F.lit(2.0) * _tp() / den)
    rows = valid_ratings(spark, root).select(sentence_f1.alias("f1"), F.col("human_rating").cast("double").alias("h"))
    return rows.agg(F.count(F.lit(1)).alias("n"), M.pearson(F.col("f1"), F.col("h")).alias("pearson"))


def edit_rating_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated percentiles of the human ratings."""
    return M.percentiles(valid_ratings(spark, root), "human_rating")


def edit_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of the human ratings with their share in percent."""
    return M.histogram(valid_ratings(spark, root), "human_rating", bins=10)


def edit_rating_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct human ratings with their counts, sorted."""
    return M.value_counts(valid_ratings(spark, root), "human_rating", alias="rating")


def replicate_counts(ratings: DataFrame, replicates: int, seed: int = SEED) -> DataFrame:
    """Per bootstrap replicate: pooled tp, fp, fn and the mean human rating."""
    columns = ["tp", "fp", "fn", "human_rating"]
    counts = ratings.select(_tp().alias("tp"), _fp().alias("fp"), _fn().alias("fn"), "human_rating")
    sums = bootstrap_sums(value_groups(counts, columns), columns, replicates, seed, "edit_ratings")
    return sums.select("replicate", "tp", "fp", "fn", (F.col("human_rating") / F.col("n")).alias("mean_rating"))


def edit_rating_bootstrap_ci(spark: SparkSession, root: str, replicates: int = 1000) -> DataFrame:
    """Bootstrap 95% interval of the pooled F1."""
    ratings = valid_ratings(spark, root)
    reps = replicate_counts(ratings, replicates).select(M.f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))
    limits = reps.agg(
        F.count(F.lit(1)).cast("bigint").alias("replicates"),
        F.percentile("f1", 0.025).alias("lower"),
        F.percentile("f1", 0.975).alias("upper"),
    )
    exact = _pooled(ratings).select(M.f1(F.col("tp"), F.col("fp"), F.col("fn"))).first()[0]
    return limits.select("replicates", F.lit(exact).alias("f1"), "lower", "upper")


def edit_metric_correlation(spark: SparkSession, root: str, replicates: int = 200, betas: int = 201) -> DataFrame:
    """Which F-beta (beta = 0, 0.01, ..., 2) correlates best with human ratings across resamples."""
    reps = replicate_counts(valid_ratings(spark, root), replicates)
    per_beta = reps.select("*", F.explode(F.sequence(F.lit(0), F.lit(betas - 1))).alias("beta_index"))
    beta = F.col("beta_index") / F.lit(100.0)
    scored = per_beta.withColumn("beta", beta).withColumn(
        "fbeta", M.f_beta(F.col("tp"), F.col("fp"), F.col("fn"), F.col("beta"))
    )
    corr = scored.groupBy("beta_index", "beta").agg(M.pearson(F.col("fbeta"), F.col("mean_rating")).alias("pearson"))
    # One row per beta (201 rows): a single ordered frame over them is cheap.
    first_best = F.row_number().over(Window.orderBy(F.desc_nulls_last("pearson"), "beta_index")) == 1
    return corr.select(F.col("beta_index").cast("int"), "beta", "pearson", first_best.alias("best"))


def annotator_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well each annotator agrees with the others who rated the same sentences, and how harsh or lenient they are.

    A rating's reference is the mean of all ratings that others gave its sentence: the sentence's
    sum less the annotator's own, so ratings are never paired with each other. Returns
    (annotator_id, n, shared, bias, agreement); ratings without others count only in ``n``.
    """
    ratings = valid_ratings(spark, root).select("annotator_id", "sentence_id", F.col("human_rating").cast("double").alias("rating"))
    own = ratings.groupBy("sentence_id", "annotator_id").agg(F.sum("rating").alias("own_sum"), F.count("rating").alias("own_n"))
    whole = own.groupBy("sentence_id").agg(F.sum("own_sum").alias("all_sum"), F.sum("own_n").alias("all_n"))
    others = own.join(whole, "sentence_id").select(
        "sentence_id", "annotator_id",
        F.try_divide(F.col("all_sum") - F.col("own_sum"), F.col("all_n") - F.col("own_n")).alias("reference"))
    shared = F.col("reference").isNotNull()
    return ratings.join(others, ["sentence_id", "annotator_id"], "left").groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(shared).alias("shared"),
        F.avg(F.col("rating") - F.col("reference")).alias("bias"),
        M.pearson(F.when(shared, F.col("rating")), F.col("reference")).alias("agreement"),
    )


VALID_RATINGS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS _r FROM edit_ratings
) WHERE _r = 1 AND gold_edits >= 0 AND predicted_edits >= 0 AND predicted_correct >= 0
  AND predicted_correct <= gold_edits AND predicted_correct <= predicted_edits
  AND human_rating BETWEEN 0 AND 100
"""

EDIT_CONFUSION_TOTALS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
t AS (SELECT count(*) AS n, sum(predicted_correct)::BIGINT AS tp,
             sum(predicted_edits - predicted_correct)::BIGINT AS fp,
             sum(gold_edits - predicted_correct)::BIGINT AS fn FROM v)
SELECT n, tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2.0 * tp + fp + fn) END AS f1
FROM t
"""

EDIT_FBETA_BY_ANNOTATOR_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
t AS (SELECT annotator_id, count(*) AS n, sum(predicted_correct)::BIGINT AS tp,
             sum(predicted_edits - predicted_correct)::BIGINT AS fp,
             sum(gold_edits - predicted_correct)::BIGINT AS fn, avg(human_rating) AS mean_rating
      FROM v GROUP BY annotator_id)
SELECT annotator_id, n, tp, fp, fn,
  CASE WHEN 1.25 * tp + 0.25 * fn + fp = 0 THEN 0.0 ELSE 1.25 * tp / (1.25 * tp + 0.25 * fn + fp) END AS f05,
  CASE WHEN 2.0 * tp + fn + fp = 0 THEN 0.0 ELSE 2.0 * tp / (2.0 * tp + fn + fp) END AS f1,
  CASE WHEN 5.0 * tp + 4.0 * fn + fp = 0 THEN 0.0 ELSE 5.0 * tp / (5.0 * tp + 4.0 * fn + fp) END AS f2,
  mean_rating
FROM t
"""

EDIT_RATING_VALUE_COUNTS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT human_rating AS rating, count(*) AS count FROM v GROUP BY 1 ORDER BY 1
"""

EDIT_RATING_PERCENTILES_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL})
SELECT unnest([1.0, 2.5, 5.0, 25.0, 50.0, 75.0, 95.0, 97.5, 99.0])::DOUBLE AS p,
       unnest(quantile_cont(human_rating::DOUBLE, [0.01, 0.025, 0.05, 0.25, 0.5, 0.75, 0.95, 0.975, 0.99])) AS value
FROM v
"""

EDIT_RATING_HISTOGRAM_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
b AS (SELECT min(human_rating)::DOUBLE AS lo, max(human_rating)::DOUBLE AS hi, count(*) AS n FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(floor((v.human_rating - b.lo) / ((b.hi - b.lo) / 10)), 9) END::INTEGER AS bin,
             count(*) AS cnt
      FROM v, b GROUP BY 1)
SELECT r.range::INTEGER AS bin, b.lo + r.range * ((b.hi - b.lo) / 10) AS lower,
       b.lo + (r.range + 1) * ((b.hi - b.lo) / 10) AS upper,
       coalesce(c.cnt, 0)::BIGINT AS count, 100.0 * coalesce(c.cnt, 0) / b.n AS percent
FROM range(10) r CROSS JOIN b LEFT JOIN c ON c.bin = r.range
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
r AS (SELECT a.annotator_id, a.human_rating::DOUBLE AS rating,
             (SELECT avg(b.human_rating) FROM v b
              WHERE b.sentence_id = a.sentence_id AND b.annotator_id <> a.annotator_id) AS reference
      FROM v a)
SELECT annotator_id, count(*) AS n, count(reference) AS shared, avg(rating - reference) AS bias,
  CASE WHEN min(rating) FILTER (reference IS NOT NULL) < max(rating) FILTER (reference IS NOT NULL)
        AND min(reference) < max(reference) THEN corr(rating, reference) END AS agreement
FROM r GROUP BY 1
"""
