"""From raw documents to packed training sequences, in five stages.

Every stage takes all that its predecessor kept and is stored as Parquet before the
next one starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm.language_id import fit_languages, keep_identified
from larkspur.llm.minhash import keep_one_of_each
from larkspur.llm.packing import pack_documents
from larkspur.llm.repeats import strip_repeats
from larkspur.llm.storage import stored
from larkspur.llm.toxicity import drop_toxic, fit_toxicity
from larkspur.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts in no known language, such as those without letters."""
    return keep_identified(docs, fit_languages(docs))


def civil_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic texts, as learned from the ``labels`` table."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, root, "labels")))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one text of every near-duplicate group."""
    return keep_one_of_each(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long passages that several places share."""
    return strip_repeats(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the texts' tokens in training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("toxicity", civil_texts),
    ("near duplicates", distinct_texts),
    ("repeated passages", fresh_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
