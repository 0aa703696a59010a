"""Marks of letters, learned from the letters around them.

A letter's window holds ``k`` characters on either side and ends at the edge of
its word.  Training counts how often each mark occurs in every window, and in its
inner parts down to the letter alone.  A prediction starts from the letter's own
shares of marks and lets each longer context that was seen in training correct
them, so known words come out as they were mostly written and new words follow
their closest relatives.

Only distinct words are trained on and predicted, each with its count, so the work
beyond counting words grows with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.diacritics import CANDIDATE_LETTERS, assemble_characters, mark_class, marked_letter

MARKS = 4
#: How many observations the shorter context is worth against the longer one.
PRIOR = 0.5


def _lowered(word: Column) -> Column:
    """Lower case, unless that changes the number of characters."""
    return F.when(F.length(F.lower(word)) == F.length(word), F.lower(word)).otherwise(word)


def letter_windows(words: DataFrame, k: int, per_letter: bool) -> DataFrame:
    """One row per character of each ``plain`` word: ``pos`` from 1, ``ch``, ``model`` and ``window``.

    ``model`` names the letter's model, and is null where no mark is possible.
    """
    edge = F.lit("." * k)
    placed = words.where(F.length("plain") > 0).select("*", F.explode(F.sequence(F.lit(1), F.length("plain"))).alias("pos"))
    letter = F.substr(_lowered(F.col("plain")), F.col("pos"), F.lit(1))
    model = F.when(letter.isin(*CANDIDATE_LETTERS), letter if per_letter else F.lit("all"))
    window = F.substr(F.concat(edge, _lowered(F.col("plain")), edge), F.col("pos"), F.lit(2 * k + 1))
    return placed.withColumns({"ch": F.substr("plain", F.col("pos"), F.lit(1)), "model": model, "window": window})


def _contexts(k: int) -> Column:
    """The window and its inner parts, the letter alone first."""
    return F.explode(F.array(*[F.substring("window", k + 1 - r, 2 * r + 1) for r in range(k + 1)])).alias("context")


def fit_marks(spellings: DataFrame, k: int = 5, per_letter: bool = True) -> DataFrame:
    """Counts of each mark by ``model`` and ``context``, from rows of ``plain``, ``word`` and count ``n``."""
    rows = letter_windows(spellings, k, per_letter).where("model is not null")
    mark = mark_class(F.substr("word", F.col("pos"), F.lit(1)))
    whole = rows.groupBy("model", "window", mark.alias("mark")).agg(F.sum("n").alias("n"))
    counts = F.array(*[F.sum(F.when(F.col("mark") == m, F.col("n")).otherwise(0)).cast("double") for m in range(MARKS)])
    return whole.select("model", "mark", "n", _contexts(k)).groupBy("model", "context").agg(counts.alias("counts"))


def predict_marks(model: DataFrame, windows: DataFrame, k: int = 5) -> DataFrame:
    """``mark`` of every distinct ``model`` and ``window``; the smaller one among equals."""
    asked = windows.where("model is not null").select("model", "window").distinct()
    seen = asked.select("*", _contexts(k)).join(model, ["model", "context"])
    levels = F.array_sort(F.collect_list(F.struct(F.length("context").alias("size"), "counts")))

    def corrected(shares: Column, level: Column) -> Column:
        total = F.aggregate(level["counts"], F.lit(0.0), lambda a, n: a + n)
        return F.zip_with(level["counts"], shares, lambda n, p: (n + PRIOR * p) / (total + PRIOR))

    even = F.array_repeat(F.lit(1.0 / MARKS), MARKS)
    shares = seen.groupBy("model", "window").agg(levels.alias("levels")).withColumn("shares", F.aggregate("levels", even, corrected))
    return shares.select("model", "window", (F.array_position("shares", F.array_max("shares")) - 1).cast("int").alias("mark"))


def spell_words(model: DataFrame, words: DataFrame, k: int = 5, per_letter: bool = True) -> DataFrame:
    """``plain`` and its predicted spelling ``top_variant`` for every distinct plain word."""
    letters = letter_windows(words.select("plain").distinct(), k, per_letter)
    marked = letters.join(predict_marks(model, letters, k), ["model", "window"], "left")
    spelled = marked.withColumn("out", marked_letter(F.col("ch"), F.coalesce("mark", F.lit(0))))
    return assemble_characters(spelled, "plain", "pos", "out", "top_variant")
