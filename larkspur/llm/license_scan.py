"""License notices found by votes of word pairs on text-to-template diagonals.

Every pair of neighbouring words is hashed and joined to the places of the same
pair in short license notices.  Pairs that keep the notice's order share one
diagonal (text position minus notice position), so counting per diagonal finds
the notices without comparing texts; neighbouring diagonals are merged, which
forgives an inserted or missing word.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.sources.tables import read_table

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Notices that tell the exact license, as words in lower case.
NOTICES = {
    "agpl-3.0": "gnu affero general public license version 3",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "licensed under cc by 4 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "gpl-2.0": "gnu general public license version 2",
    "gpl-3.0": "gnu general public license version 3",
    "lgpl": "gnu lesser general public license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Neighbouring diagonals this close belong to one occurrence.
_DRIFT = 1


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per neighbouring word pair of each phrase and notice."""
    rows = [
        (label, base, len(words) - 1, at, words[at], words[at + 1])
        for base, texts in ((True, phrases), (False, notices))
        for label, words in ((label, text.split()) for label, text in texts.items())
        for at in range(len(words) - 1)
    ]
    pairs = spark.createDataFrame(rows, "label string, base boolean, pairs int, at int, w0 string, w1 string")
    return pairs.select("label", "base", "pairs", "at", F.xxhash64("w0", "w1").alias("pair"))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    coverage: float = 0.9,
) -> DataFrame:
    """One row per row of ``docs`` with its license labels.

    ``n_base`` counts every place where a phrase's words stand consecutively and
    ``first_word``/``last_word`` are the smallest and largest word index of such
    places.  ``labels`` adds the notices of which at least ``coverage`` of the
    word pairs were found; ``score`` is 1 for a phrase, else the best share of a
    notice's pairs found.  A null or empty text has no words, no labels and score 0.
    Rows that repeat an id are judged one by one; other columns are ignored.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), _SEPARATORS), lambda w: w != "")
    split = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    # The last element pairs a word with null; it stands for the document itself.
    paired = split.select(
        "doc_id",
        "row",
        F.size("words").alias("n_words"),
        F.posexplode(
            F.zip_with(
                F.concat(F.array(F.lit(None).cast("string")), "words"),
                F.concat("words", F.array(F.lit(None).cast("string"))),
                lambda a, b: F.when(a.isNull(), F.lit(0)).when(b.isNull(), F.lit(1)).otherwise(F.xxhash64(a, b)),
            )
        ).alias("spot", "pair"),
    )
    spark = docs.sparkSession
    marker = spark.range(1).select(
        F.lit(None).cast("string").alias("label"), F.lit(False).alias("base"), F.lit(0).alias("pairs"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("pair")
    )
    # Both tables of word pairs are constants of this module's size.
    hits = paired.join(F.broadcast(_templates(spark, phrases, notices).unionByName(marker)), "pair")
    votes = hits.groupBy("doc_id", "row", "n_words", "label", "base", "pairs", (F.col("spot") - 1 - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    near = Window.partitionBy("row", "label", "base").orderBy("diagonal").rangeBetween(-_DRIFT, _DRIFT)
    share = F.least(F.lit(1.0), F.sum("votes").over(near) / F.col("pairs"))
    judged = votes.withColumn("share", F.when(F.col("label").isNotNull(), share)).withColumn(
        "place", F.col("base") & (F.col("votes") == F.col("pairs"))
    )
    listed = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    verified = F.col("place") | (~F.col("base") & (F.col("share") >= coverage))
    return judged.groupBy("row", "doc_id", "n_words").agg(
        F.sum(F.col("place").cast("long")).alias("n_base"),
        F.min(F.when(F.col("place"), F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("place"), F.col("diagonal"))).cast("long").alias("last_word"),
        listed(F.col("place")).alias("base_labels"),
        listed(verified).alias("labels"),
        F.coalesce(F.max(F.when(F.col("place"), F.lit(1.0)).when(~F.col("base"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).select("doc_id", F.col("n_words").cast("long"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
