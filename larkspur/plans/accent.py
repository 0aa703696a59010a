"""Diacritic restoration jobs over the accented corpus (``accent_text``) and
the spelling dictionary (``variant_lines``).

Every job starts from :func:`stripped_paragraphs`: the corpus without a
leading byte-order mark (``target``) and with marks removed (``plain``), one
row per paragraph, hash-partitioned by ``para_id`` so that per-paragraph
regrouping after an explode needs no further exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import blank_separated, code_points, tokens
from larkspur.operators import context_marks as CM
from larkspur.operators import diacritics as D
from larkspur.operators import letter_networks as LN
from larkspur.session import work_dir
from larkspur.sources.dictionary import parse_variant_lines
from larkspur.sources.tables import read_table
from larkspur.sources.text_files import read_documents, write_documents


# DuckDB statement of strip_diacritics: leading byte-order mark removed, alphabet letters mapped to plain ones.
STRIP_DIACRITICS_SQL = """
SELECT para_id, doc_id, para_no, split,
       translate(t, 'áčďéěíňóřšťúůýžÁČĎÉĚÍŇÓŘŠŤÚŮÝŽ', 'acdeeinorstuuyzACDEEINORSTUUYZ') AS plain,
       t AS target
FROM (SELECT *, regexp_replace(text, '^' || chr(65279), '') AS t FROM accent_text)
"""

# DuckDB statement of parse_variant_dictionary: split at white-space runs, first piece is the key.
PARSE_VARIANT_DICTIONARY_SQL = """
WITH pieces AS (
  SELECT list_filter(regexp_split_to_array(line, '[ \\t\\r\\n]+'), lambda x: x <> '') AS p FROM variant_lines
), keyed AS (
  SELECT p[1] AS plain, p[2:] AS rest FROM pieces WHERE len(p) > 0
)
SELECT plain, list_sort(list_distinct(flatten(list(rest)))) AS variants, count(*) AS n_lines
FROM keyed GROUP BY plain
"""

# DuckDB statement of corpus_variant_dictionary: words of training paragraphs grouped by their plain form.
CORPUS_VARIANT_DICTIONARY_SQL = """
WITH words AS (
  SELECT unnest(regexp_extract_all(regexp_replace(text, '^' || chr(65279), ''), '[\\p{L}\\p{N}_]+')) AS word
  FROM accent_text WHERE split = 'train'
), spellings AS (
  SELECT translate(word, 'áčďéěíňóřšťúůýžÁČĎÉĚÍŇÓŘŠŤÚŮÝŽ', 'acdeeinorstuuyzACDEEINORSTUUYZ') AS plain,
         word, count(*) AS n
  FROM words GROUP BY ALL
)
SELECT plain, list_sort(list(word)) AS variants, sum(n)::BIGINT AS count,
       arg_min(word, (-n, word)) AS top_variant
FROM spellings GROUP BY plain
"""


def stripped_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """para_id, doc_id, para_no, split, plain, target."""
    corpus = read_table(spark, root, "accent_text").select("para_id", "doc_id", "para_no", "split", "text")
    return D.strip_corpus(corpus).select("para_id", "doc_id", "para_no", "split", "plain", "target")


def strip_diacritics(spark: SparkSession, root: str) -> DataFrame:
    """The plain input of restoration next to its accented target, one row per paragraph."""
    return stripped_paragraphs(spark, root)


def diacritic_mark_labels(spark: SparkSession, root: str) -> DataFrame:
    """The mark class (0 none, 1 acute, 2 caron, 3 ring) of every character."""
    return D.mark_labels(stripped_paragraphs(spark, root).repartition("para_id"))


def apply_marks(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the accented paragraphs from plain characters and their mark classes."""
    labels = D.mark_labels(stripped_paragraphs(spark, root).repartition("para_id"))
    return D.apply_marks(labels)


def char_context_windows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Eleven code points of context for every plain character, with its mark class."""
    return D.char_context(stripped_paragraphs(spark, root), k=k)


def candidate_windows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Lower-cased windows around the letters that can carry a mark."""
    return D.candidate_windows(stripped_paragraphs(spark, root), k=k)


def corpus_variant_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """plain word -> its spellings in the training paragraphs, count and most frequent spelling."""
    train = stripped_paragraphs(spark, root).where(F.col("split") == "train")
    return D.spelling_dictionary(train)


def parse_variant_dictionary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The dictionary file parsed to one row per plain key, stored as the table ``<out>/dictionary``."""
    path = f"{out or work_dir(spark, 'variant_dictionary')}/dictionary"
    parse_variant_lines(read_table(spark, root, "variant_lines").select("line")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dictionary_extend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The dictionary with the training paragraphs' missing spellings, stored as ``<out>/extended``, so that the gate keeps them."""
    out = out or work_dir(spark, "variant_dictionary")
    train = stripped_paragraphs(spark, root).where(F.col("split") == "train")
    D.extend_dictionary(parse_variant_dictionary(spark, root, out), train).write.mode("overwrite").parquet(f"{out}/extended")
    return spark.read.parquet(f"{out}/extended")


def restore_by_top_variant(spark: SparkSession, root: str) -> DataFrame:
    """Restore test paragraphs with each plain word's most frequent training spelling."""
    paragraphs = stripped_paragraphs(spark, root)
    dictionary = D.spelling_dictionary(paragraphs.where(F.col("split") == "train"))
    test = paragraphs.where(F.col("split") == "test").repartition("para_id")
    return D.restore_by_dictionary(test, dictionary)


def dictionary_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass the test paragraphs' words (as predictions) through the dictionary gate."""
    test = stripped_paragraphs(spark, root).where(F.col("split") == "test").repartition("para_id")
    dictionary = parse_variant_dictionary(spark, root)
    return D.gate_words(D.aligned_pieces(test, "target"), dictionary)


def documents_of_test_split(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, content: test paragraphs joined by newlines in paragraph order."""
    test = stripped_paragraphs(spark, root).where(F.col("split") == "test")
    ordered = F.array_sort(F.collect_list(F.struct(F.col("para_no").alias("n"), F.col("target").alias("t"))))
    return test.groupBy("doc_id").agg(F.array_join(F.transform(ordered, lambda x: x["t"]), "\n").alias("content"))


def write_restored_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one UTF-8 text file per test document and return what reads back."""
    out = out or work_dir(spark, "restored_text")
    write_documents(documents_of_test_split(spark, root), out)
    return read_documents(spark, out)


def _restore(spark: SparkSession, root: str, per_letter: bool, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit the mark model on the training paragraphs, save it, restore the test paragraphs and report how well."""
    paragraphs = stripped_paragraphs(spark, root)
    train, test = (paragraphs.where(F.col("split") == part) for part in ("train", "test"))
    spellings = D.word_spellings(train).groupBy("plain", "word").agg(F.count(F.lit(1)).alias("n"))
    CM.fit_marks(spellings, per_letter=per_letter).write.mode("overwrite").parquet(f"{out}/model")
    spelled = CM.spell_words(spark.read.parquet(f"{out}/model"), D.word_spellings(test), per_letter=per_letter)
    restored = D.restore_by_dictionary(test, spelled).select("para_id", "restored")
    restored.write.mode("overwrite").parquet(f"{out}/letters")
    restored = spark.read.parquet(f"{out}/letters")
    restoration_quality(restored, test).write.mode("overwrite").parquet(f"{out}/report")
    return restored, test


def restoration_quality(restored: DataFrame, test: DataFrame) -> DataFrame:
    """One row: how many words and letters that can carry a mark there are, and the shares that equal their target."""

    def equal(pieces, kept=None) -> Column:
        pairs = F.arrays_zip(pieces(F.col("restored")).alias("r"), pieces(F.col("target")).alias("t"))
        pairs = F.filter(pairs, kept) if kept else pairs
        return F.struct(F.size(F.filter(pairs, lambda z: z["r"] == z["t"])).alias("right"), F.size(pairs).alias("all"))

    can_carry = lambda z: F.lower(D.strip_marks(z["t"])).isin(*D.CANDIDATE_LETTERS)
    scored = restored.join(test.select("para_id", "target"), "para_id").select(
        equal(tokens).alias("word"), equal(code_points, can_carry).alias("letter"))
    parts = ("word", "letter")
    totals = [F.coalesce(F.sum(f"{x}.all"), F.lit(0)).cast("long").alias(f"{x}s") for x in parts]
    return scored.agg(*totals, *[F.try_divide(F.sum(f"{x}.right"), F.sum(f"{x}.all")).alias(f"{x}_accuracy") for x in parts])


def restore_per_letter(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test paragraphs restored by one model per letter that can carry a mark."""
    return _restore(spark, root, True, out or work_dir(spark, "restore_per_letter"))[0]


def restore_global_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test paragraphs restored by a single model; the letter is part of its window."""
    return _restore(spark, root, False, out or work_dir(spark, "restore_global"))[0]


def restore_with_dictionary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-letter restoration, then every word between white space through the dictionary gate.

    The result is written to ``out``/restored and its quality to ``out``/gated_report.
    """
    out = out or work_dir(spark, "restore_with_dictionary")
    restored, test = _restore(spark, root, True, out)
    pieces = D.aligned_pieces(test.join(restored, "para_id"), "restored", blank_separated)
    gated = D.gate_words(pieces, parse_variant_dictionary(spark, root))
    gated.select("para_id", F.col("gated").alias("restored")).write.mode("overwrite").parquet(f"{out}/restored")
    result = spark.read.parquet(f"{out}/restored")
    restoration_quality(result, test).write.mode("overwrite").parquet(f"{out}/gated_report")
    return result


#: Hidden layers that are tried for each letter.
LETTER_SHAPES = ["50", "100", "250", "250-100"]


def restore_shape_search(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which network serves each letter best on held-out paragraphs.

    The chosen networks are fitted again on all training paragraphs and saved in
    ``out``/letters; the test paragraphs that they restore are in ``out``/restored, and
    their accuracy is in ``out``/report.
    """
    out = out or work_dir(spark, "restore_shape_search")
    paragraphs = stripped_paragraphs(spark, root)
    train, test = (paragraphs.where(F.col("split") == part) for part in ("train", "test"))
    held = F.pmod("para_id", F.lit(5)) == 0
    tried = LN.fit_letters(train.where(~held), {letter: LETTER_SHAPES for letter in D.CANDIDATE_LETTERS}, f"{out}/tried")
    LN.shape_accuracy(train.where(held), tried, LETTER_SHAPES).write.mode("overwrite").parquet(f"{out}/search")
    search = spark.read.parquet(f"{out}/search")
    chosen = {r["letter"]: [r["hidden"]] for r in search.where("chosen").collect()}
    LN.fit_letters(train, chosen, f"{out}/passes").write.mode("overwrite").parquet(f"{out}/letters")
    LN.restore_letters(test, spark.read.parquet(f"{out}/letters")).write.mode("overwrite").parquet(f"{out}/restored")
    restoration_quality(spark.read.parquet(f"{out}/restored"), test).write.mode("overwrite").parquet(f"{out}/report")
    return search


def restore_compare(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every restorer, and the plain text, scored on the same test paragraphs by word and by letter."""
    out = out or work_dir(spark, "restore_compare")
    test = stripped_paragraphs(spark, root).where(F.col("split") == "test")
    gated = restore_with_dictionary(spark, root, f"{out}/dictionary")
    restorers = {
        "plain": test.select("para_id", F.col("plain").alias("restored")),
        "top_variant": restore_by_top_variant(spark, root).select("para_id", "restored"),
        "global": restore_global_model(spark, root, f"{out}/global"),
        # The gate works on what the letter models restored.
        "per_letter": spark.read.parquet(f"{out}/dictionary/letters"),
        "dictionary": gated,
    }
    scores = [restoration_quality(restored, test).withColumn("restorer", F.lit(name)) for name, restored in restorers.items()]
    return reduce(DataFrame.unionByName, scores).select("restorer", "words", "word_accuracy", "letters", "letter_accuracy")
