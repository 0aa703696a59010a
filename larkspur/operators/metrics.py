"""Evaluation metrics and descriptive statistics as aggregate expressions.

Every metric is an expression over aggregated counts, so it can be computed
for any grouping (per model, fold, replicate or annotator) in one pass with
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Percentile levels of the resampling reports, in percent.
REPORT_PERCENTILES = [1.0, 2.5, 5.0, 25.0, 50.0, 75.0, 95.0, 97.5, 99.0]


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f_beta(tp: Column, fp: Column, fn: Column, beta: float | Column) -> Column:
    """(1 + b²) tp / ((1 + b²) tp + b² fn + fp); 0 when the denominator is 0."""
    b2 = (beta * beta) if isinstance(beta, Column) else F.lit(float(beta) ** 2)
    num = (F.lit(1.0) + b2) * tp
    return ratio(num, num + b2 * fn + fp)


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(F.lit(2.0) * tp, F.lit(2.0) * tp + fp + fn)


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson correlation; null when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def rmse(label: Column, pred: Column) -> Column:
    return F.sqrt(F.avg(F.pow(pred - label, 2)))


def accuracy(label: Column, pred: Column) -> Column:
    return F.avg((label == pred).cast("double"))


def percentiles(df: DataFrame, col: str, levels: list[float] = REPORT_PERCENTILES) -> DataFrame:
    """Linearly interpolated percentiles (rank (n - 1) p / 100), one row per level."""
    values = df.agg(F.percentile(F.col(col).cast("double"), [p / 100.0 for p in levels]).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(p) for p in levels]), F.col("i") + 1).alias("p"), F.col("value"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin; empty bins kept.

    The range is one scalar aggregate read back to the driver; binning and
    counting then run as one partially aggregated pass.
    """
    x = F.col(col).cast("double")
    lo, hi, n = df.agg(F.min(x), F.max(x), F.count(x)).first()
    if not n:
        lo, hi = 0.0, 0.0
    width = (hi - lo) / bins
    bin_of = F.lit(0) if hi == lo else F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = df.where(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    count = F.coalesce(F.col("count"), F.lit(0))
    return frame.join(counts, on="bin", how="left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        count.cast("bigint").alias("count"),
        (F.lit(100.0) * count / F.lit(max(n, 1))).alias("percent"),
    )


def value_counts(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Distinct values with their counts, sorted by value."""
    return df.groupBy(F.col(col).alias(alias or col)).agg(F.count(F.lit(1)).alias("count")).orderBy(alias or col)


def class_impurity(df: DataFrame, label: str = "label") -> DataFrame:
    """n, n_0, n_1, weighted Gini, weighted entropy and the majority class of a 0/1 label."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n_0"),
        F.count_if(F.col(label) == 1).alias("n_1"),
    )
    n, n0, n1 = F.col("n").cast("double"), F.col("n_0").cast("double"), F.col("n_1").cast("double")
    return counts.select(
        F.col("n").cast("bigint"), F.col("n_0").cast("bigint"), F.col("n_1").cast("bigint"),
        weighted_gini([n0, n1]).alias("gini"),
        weighted_entropy([n0, n1]).alias("entropy"),
        F.when(n1 > n0, 1).otherwise(0).alias("majority"),
    )


def weighted_gini(counts: list[Column]) -> Column:
    """n * sum p (1 - p) from class counts; 0 for an empty node."""
    n = sum(counts[1:], counts[0])
    inner = sum([c * (n - c) for c in counts[1:]], counts[0] * (n - counts[0]))
    return F.when(n > 0, inner / n).otherwise(F.lit(0.0))


def weighted_entropy(counts: list[Column]) -> Column:
    """-n * sum p ln p from class counts (0 ln 0 = 0)."""
    n = sum(counts[1:], counts[0])
    terms = [F.when(c > 0, c * F.ln(c / n)).otherwise(F.lit(0.0)) for c in counts]
    return -sum(terms[1:], terms[0])


def macro_f1(df: DataFrame, actual: str, predicted: str, by: tuple[str, ...] = ()) -> DataFrame:
    """n, accuracy and the unweighted mean F1 over classes present as actual or predicted, per group of ``by``."""
    hit = F.col(actual) == F.col(predicted)
    sides = F.explode(F.array(
        F.struct(F.col(actual).alias("cls"), F.lit(True).alias("is_actual"), hit.alias("hit")),
        F.struct(F.col(predicted).alias("cls"), F.lit(False).alias("is_actual"), hit.alias("hit")),
    ))
    per_class = df.select(*by, sides.alias("e")).groupBy(*by, F.col("e.cls").alias("cls")).agg(
        F.count_if(F.col("e.is_actual") & F.col("e.hit")).alias("tp"),
        F.count_if(~F.col("e.is_actual") & ~F.col("e.hit")).alias("fp"),
        F.count_if(F.col("e.is_actual") & ~F.col("e.hit")).alias("fn"),
    )
    n = F.sum(F.col("tp") + F.col("fn"))
    return per_class.groupBy(*by).agg(
        n.cast("bigint").alias("n"),
        ratio(F.sum("tp"), n).alias("accuracy"),
        F.avg(f1(F.col("tp"), F.col("fp"), F.col("fn"))).alias("macro_f1"),
    )
