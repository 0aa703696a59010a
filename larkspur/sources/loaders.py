"""Loaders that turn raw project tables into typed, validated feature rows.

Each loader returns ``(valid, quarantine)``. Loaders never drop a row
silently: every distinct key lands in exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.text import BOM
from larkspur.sources.ingest import first_failure, split_valid

# Native-language classes of the essay corpus, in label-index order.
ESSAY_CLASSES = ["ar", "de", "es", "fr", "hi", "it", "ja", "ko", "te", "tr", "zh"]
THYROID_FLAGS = [f"b{i}" for i in range(15)]
THYROID_MEASURES = [f"x{i}" for i in range(6)]
PATIENT_FEATURES = ["age", "sex", "bmi", "bp", "s1", "s2", "s3", "s4", "s5", "s6"]
IMAGE_SIZE = 784


def posts_clean(posts: DataFrame) -> DataFrame:
    """One row per post_id (redelivered copies dropped) with ``is_late``."""
    late = F.col("received_at") > F.col("posted_at") + F.expr("INTERVAL 24 HOURS")
    return posts.dropDuplicates(["post_id"]).withColumn("is_late", late)


def edit_ratings_checked(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ratings split into rows obeying the count rules and the rest."""
    g, p, c, h = (F.col(x) for x in ("gold_edits", "predicted_edits", "predicted_correct", "human_rating"))
    reason = first_failure(
        ((g >= 0) & (p >= 0) & (c >= 0), "negative count"),
        ((c <= g) & (c <= p), "correct exceeds gold or predicted"),
        (h.between(0, 100), "rating outside 0-100"),
    )
    return split_valid(ratings.dropDuplicates(["rating_id"]), reason)


def irony_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``label TAB text`` lines; BOM and a trailing CR are removed first."""
    cleaned = F.regexp_replace(F.regexp_replace(F.col("line"), "^" + BOM, ""), "\r\\z", "")
    distinct = lines.dropDuplicates(["line_id"]).withColumn("_clean", cleaned)
    fields = F.split(F.col("_clean"), "\t", -1)
    reason = first_failure(
        (F.size(fields) == 2, "expected exactly one tab"),
        (F.element_at(fields, 1).isin("0", "1"), "label is not 0 or 1"),
    )
    valid, bad = split_valid(distinct.withColumn("_fields", fields), reason)
    parsed = valid.select(
        "line_id",
        "file_name",
        "line_no",
        F.when(F.col("file_name").endswith("-test.tsv"), "test").otherwise("train").alias("part"),
        F.element_at("_fields", 1).cast("int").alias("label"),
        F.element_at("_fields", 2).alias("text"),
    )
    return parsed, bad.select("line_id", "line", "reason")


def essays_encoded(essays: DataFrame) -> DataFrame:
    """Essays with ``label_index`` in :data:`ESSAY_CLASSES`; an unknown code fails the job."""
    classes = F.array(*[F.lit(c) for c in ESSAY_CLASSES])
    pos = F.array_position(classes, F.col("native_lang"))
    label = (
        F.when(F.col("native_lang").isNull() | (F.col("native_lang") == ""), F.lit(None).cast("int"))
        .when(pos > 0, (pos - 1).cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown native language: "), F.col("native_lang"))).cast("int"))
    )
    return essays.select("essay_id", "split", label.alias("label_index"), "prompt", "level", "text")


def digit_images_checked(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Images with 784 in-range pixels and a label in 0-9 or null; the rest quarantined."""
    px = F.col("pixels")
    in_range = F.forall(px, lambda v: v.isNotNull() & (v >= 0) & (v <= 255))
    reason = first_failure(
        (px.isNotNull() & (F.size(px) == IMAGE_SIZE), "pixel count is not 784"),
        (in_range, "pixel null or outside 0-255"),
        (F.col("label").isNull() | F.col("label").between(0, 9), "label outside 0-9"),
    )
    valid, bad = split_valid(images.dropDuplicates(["image_id"]), reason)
    features = valid.select(
        "image_id", "writer_id", "split",
        F.transform("pixels", lambda v: v.cast("double")).alias("features"),
        F.col("label").cast("int").alias("label"),
    )
    return features, bad.select("image_id", "reason")


def thyroid_features(records: DataFrame) -> DataFrame:
    """record_id, features (b0..b14 then x0..x5 as doubles), label; one row per record."""
    cols = [F.col(c).cast("double") for c in THYROID_FLAGS + THYROID_MEASURES]
    return records.dropDuplicates(["record_id"]).select("record_id", F.array(*cols).alias("features"), F.col("label").cast("int"))


def patient_features(measures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """measure_id, features (10 values), label; rows with a null feature quarantined."""
    complete = F.lit(True)
    for c in PATIENT_FEATURES:
        complete = complete & F.col(c).isNotNull()
    reason = first_failure((complete, "null feature"))
    valid, bad = split_valid(measures, reason)
    rows = valid.select(
        "measure_id",
        F.array(*[F.col(c).cast("double") for c in PATIENT_FEATURES]).alias("features"),
        F.col("progression").cast("double").alias("label"),
    )
    return rows, bad.select("measure_id", "reason")
