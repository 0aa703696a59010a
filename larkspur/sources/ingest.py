"""Idempotent ingestion: dedup redelivered rows, quarantine invalid ones, upsert by key.

Tables are plain Parquet folders. An upsert appends only rows whose key is
not yet in the table (a left anti join on the key), so rerunning a load, or
resuming after a stop, never duplicates a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _read_existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def upsert_by_key(spark: SparkSession, rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows of new keys to the Parquet table at ``path``; return the table."""
    fresh = rows.dropDuplicates([key])
    existing = _read_existing(spark, path, rows.schema)
    if existing is not None:
        fresh = fresh.join(existing.select(key), on=key, how="left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def split_valid(rows: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``); ``reason`` is null for valid rows."""
    tagged = rows.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first failed check (each check is (ok, message)), else null."""
    expr = F.lit(None).cast("string")
    for ok, message in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(expr)
    return expr


def write_load(valid: DataFrame, bad: DataFrame, path: str, table: str) -> DataFrame:
    """Store one load's valid rows, quarantined rows and the counts of both; return the valid rows as stored.

    A repeated load replaces all three. ``<path>/counts`` has one row: valid, quarantined.
    """
    spark = valid.sparkSession
    stored = {}
    for name, rows in ((table, valid), ("quarantine", bad)):
        rows.write.mode("overwrite").parquet(f"{path}/{name}")
        stored[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
    counts = [(stored[table].count(), stored["quarantine"].count())]
    spark.createDataFrame(counts, "valid long, quarantined long").write.mode("overwrite").parquet(f"{path}/counts")
    return stored[table]
