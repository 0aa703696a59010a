"""Writing and reading one UTF-8 text file per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_documents(docs: DataFrame, path: str, key: str = "doc_id", content: str = "content") -> None:
    """Write each document's ``content`` as its own text file under ``path/<key>=<value>/``.

    Rows are hash-partitioned by key first so every document is written by
    exactly one task, into exactly one file.
    """
    (docs.select(key, content).repartition(key)
        .write.mode("overwrite").partitionBy(key).option("encoding", "UTF-8").text(path))


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read files written by :func:`write_documents` back to (key, content)."""
    raw = spark.read.text(path, wholetext=True)
    if key not in raw.columns:
        # No document was written, so there is no partition folder to discover the key from.
        return spark.createDataFrame([], f"{key} bigint, content string")
    # The text writer ends every record with one newline; drop exactly that one.
    return raw.select(F.col(key).cast("bigint").alias(key), F.regexp_replace("value", "\n\\z", "").alias("content"))
