"""Differences between two sets of rows, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values that each column is cut into, so that no task holds a whole column.
RANGES = 200


def column_drift(known: DataFrame, new: DataFrame, flags: list[str], measures: list[str]) -> DataFrame:
    """Means, unseen values and the largest gap between the cumulative shares of ``known`` and ``new``.

    One row per column: ``column``, ``position``, ``n_known``, ``n_new``, ``mean_known``,
    ``mean_new``, ``unseen`` (new rows whose value no known row has; flags only) and
    ``distance``.  An empty side has a null mean and no distance.
    """
    columns = [*flags, *measures]
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]))
    sides = known.select(cells.alias("cell"), F.lit(0).alias("new")).unionByName(new.select(cells.alias("cell"), F.lit(1).alias("new")))
    # A frequent value is one row from here on.
    values = sides.groupBy("cell.position", "cell.value").agg(F.sum(1 - F.col("new")).alias("known"), F.sum("new").alias("new"))
    cuts = values.groupBy("position").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)]).alias("cuts"))
    ranged = values.join(F.broadcast(cuts), "position").withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    totals = ranged.groupBy("position", "range").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    column = Window.partitionBy("position")
    earlier = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("position", "range", *[
        f.alias(f"{side}_{name}") for side in ("known", "new")
        for name, f in (("before", F.coalesce(F.sum(side).over(earlier), F.lit(0))), ("all", F.sum(side).over(column)))])
    so_far = Window.partitionBy("position", "range").orderBy("value")
    share = lambda side: F.try_divide(F.col(f"{side}_before") + F.sum(side).over(so_far), F.col(f"{side}_all"))
    gaps = ranged.join(F.broadcast(offsets), ["position", "range"]).withColumn("gap", F.abs(share("known") - share("new")))
    mean = lambda side: F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"mean_{side}")
    found = gaps.groupBy("position").agg(
        F.sum("known").alias("n_known"), F.sum("new").alias("n_new"), mean("known"), mean("new"),
        F.sum(F.when(F.col("known") == 0, F.col("new")).otherwise(0)).alias("unseen"), F.max("gap").alias("distance"))
    names = known.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, position int")
    count = lambda side: F.coalesce(f"n_{side}", F.lit(0)).cast("long").alias(f"n_{side}")
    unseen = F.when(F.col("position") < len(flags), F.coalesce("unseen", F.lit(0))).cast("long").alias("unseen")
    return names.join(found, "position", "left").select("column", "position", count("known"), count("new"), "mean_known", "mean_new", unseen, "distance")
