import os

from pyspark.sql import functions as F
from larkspur.functions.text import tokens, word_ngrams


def test_tokens_keep_case_marks_and_underscore(spark):
    df = spark.createDataFrame([("čaj é_1",), ("Hello, WORLD-2x!",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["čaj", "é_1"], ["Hello", "WORLD", "2x"], []]


def test_word_ngrams_in_n_major_order_and_short_texts(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(word_ngrams(F.col("t"), 1, 3)).collect()]
    assert got == [["a", "b", "c", "a b", "b c", "a b c"], ["x"], []]
