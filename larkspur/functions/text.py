"""Text expressions: tokens, n-grams and word/gap segmentation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, Unicode digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Words of at least two such characters (the vectoriser's default token).
LONG_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A text split into alternating word and non-word pieces, nothing dropped.
PIECE_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"
BOM = "\ufeff"


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(text, "^" + BOM, "")


def tokens(text: Column, min_len: int = 1) -> Column:
    """Words of ``text`` in reading order, case kept; an empty array for null text."""
    pattern = WORD_PATTERN if min_len <= 1 else r"[\p{L}\p{N}_]{%d,}" % min_len
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>"))


def words_and_gaps(text: Column) -> Column:
    """The pieces of ``text``: words and the runs between them, in order."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0), F.array().cast("array<string>"))


def blank_separated(text: Column) -> Column:
    """The pieces of ``text`` when only white space separates words, in order."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(r"(?U)\s+|\S+"), 0), F.array().cast("array<string>"))


def is_word(piece: Column) -> Column:
    return piece.rlike("^" + WORD_PATTERN + "$")


def code_points(text: Column) -> Column:
    """The characters of ``text`` one code point each (newlines included)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit("(?s)."), 0), F.array().cast("array<string>"))


def _ngram_at(toks: Column, n: int):
    """A one-argument lambda for ``transform``: the n-gram starting at 1-based position i."""
    return lambda i: F.array_join(F.slice(toks, i, n), " ")


def word_ngrams(toks: Column, lo: int, hi: int) -> Column:
    """All n-grams of ``toks`` for n in [lo, hi], tokens joined by one space, n-major order."""
    per_n = []
    for n in range(lo, hi + 1):
        count = F.greatest(F.size(toks) - F.lit(n - 1), F.lit(0))
        starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
        per_n.append(F.transform(starts, _ngram_at(toks, n)))
    return F.flatten(F.array(*per_n)) if len(per_n) > 1 else per_n[0]
