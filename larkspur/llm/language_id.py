"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds a bit per language, so one look-up of
an n-gram returns every language that contains it.  A text's language is the one
that contains most of its n-grams, after taking off what false positives add.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.words import ALNUM, mix, slices
from larkspur.sources.tables import read_table

SLOTS_LOG2 = 21
PROBES = 3
GRAM = 5
MAX_DOCUMENTS = 3_000
UNKNOWN = "und"


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Mixed codes of all byte n-grams of lower-cased texts, and the text of each."""
    # Two blanks at either end give even a single letter an n-gram; a zero byte parts texts.
    raw = np.frombuffer(b"\0".join(b"  " + t.replace(b"\0", b" ") + b"  " for t in texts), np.uint8)
    folded = np.where(ALNUM.inside[raw] | (raw == 0), raw, np.uint8(32))
    code = np.zeros(len(raw) - GRAM + 1, np.uint64)
    parted = np.zeros(len(code), bool)
    for i in range(GRAM):
        piece = folded[i : len(raw) - GRAM + 1 + i]
        code = (code << np.uint64(8)) | piece
        parted |= piece == 0
    text = np.cumsum(raw == 0)[: len(code)]
    # An n-gram of blanks says nothing.
    good = ~parted & (code != int.from_bytes(b" " * GRAM, "big"))
    return mix(code[good]), text[good]


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    return [((codes >> np.uint64(i * SLOTS_LOG2)) & np.uint64((1 << SLOTS_LOG2) - 1)).astype(np.int64) for i in range(PROBES)]


def _lowered(text: str) -> Column:
    return F.encode(F.lower(F.coalesce(F.col(text), F.lit(""))), "UTF-8")


@dataclass
class LanguageFilter:
    """Bit masks by slot; bit i stands for ``languages[i]``."""

    languages: list[str]
    masks: np.ndarray

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language the share of n-grams it contains, false positives taken off."""
        false = np.array([np.mean(self.masks >> i & 1) ** PROBES for i in range(len(self.languages))])
        found = np.zeros((len(texts), len(self.languages)))
        for at, upto in slices(texts, 500_000):
            codes, text = _grams(texts[at:upto])
            hit = self.masks[_slots(codes)[0]]
            for slots in _slots(codes)[1:]:
                hit = hit & self.masks[slots]
            total = np.maximum(1, np.bincount(text, minlength=upto - at))
            for i in range(len(self.languages)):
                found[at:upto, i] = np.bincount(text[(hit >> i & 1).astype(bool)], minlength=upto - at) / total
        return np.clip((found - false) / np.maximum(1e-9, 1 - false), 0, 1)


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_documents: int = MAX_DOCUMENTS, min_documents: int = 3, noise: float = 0.2
) -> LanguageFilter:
    """Learn the n-grams of every language named in ``docs`` (62 at most).

    About ``max_documents`` texts a language are read, whole and chosen by a hash
    of the text.  A language contains an n-gram that at least ``min_documents`` of
    its texts hold (fewer when it has few texts), unless another language uses it
    over 1 / ``noise`` times as often.  Rows without a language or text don't count.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(62).collect()}
    languages = sorted(sizes)
    kind = np.uint8 if len(languages) <= 8 else np.int64
    if not languages:
        return LanguageFilter([], np.zeros(1 << SLOTS_LOG2, kind))
    chances = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_documents / sizes[lang]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < F.element_at(chances, F.col("lang")))

    def count(batches):
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                texts = part["text"].tolist()
                for at, upto in slices(texts, 500_000):
                    codes, text = _grams(texts[at:upto])
                    # Once for each text that holds it.
                    order = np.lexsort((text, codes))
                    codes, text = codes[order], text[order]
                    fresh = np.ones(len(codes), bool)
                    fresh[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
                    code, n = np.unique(codes[fresh], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "code": code.view(np.int64), "n": n})

    held = {lang: min(size, max_documents) for lang, size in sizes.items()}
    counted = sample.select("lang", _lowered("text").alias("text")).mapInPandas(count, "lang string, code long, n long").groupBy("code", "lang").agg(F.sum("n").alias("n"))
    enough = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(min_documents, 1 + held[lang] // 50))])
    size = F.create_map(*[F.lit(x) for lang in languages for x in (lang, held[lang])])
    bit = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, 1 << i)])
    rate = F.col("n") / F.element_at(size, F.col("lang"))
    per_gram = counted.where(F.col("n") >= F.element_at(enough, F.col("lang"))).groupBy("code").agg(
        F.collect_list(F.struct(rate.alias("rate"), F.element_at(bit, F.col("lang")).cast("long").alias("bit"))).alias("seen")
    )
    contained = F.filter("seen", lambda s: s["rate"] >= noise * F.array_max(F.transform("seen", lambda t: t["rate"])))
    mask = F.aggregate(contained, F.lit(0).cast("long"), lambda a, s: a.bitwiseOR(s["bit"]))
    slot = lambda i: F.shiftrightunsigned("code", i * SLOTS_LOG2).bitwiseAND((1 << SLOTS_LOG2) - 1)
    slots = per_gram.select(mask.alias("mask"), F.explode(F.array(*[slot(i) for i in range(PROBES)])).alias("slot"))
    # At most one row per slot comes to the driver.
    table = slots.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    masks = np.zeros(1 << SLOTS_LOG2, kind)
    masks[table["slot"].to_numpy()] = table["mask"].to_numpy().astype(kind)
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of n-grams the language contains.

    Whole texts are read.  A text that is null or has no letters gets ``und`` and
    score 0, as do all texts of a model without languages.  Ties go to the first
    language by name.  Columns of ``docs`` with these two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    text, ready = "_lowered_text", "_has_letters"
    wide = kept.withColumns({text: _lowered(text_col), ready: letters})
    order = [*kept.columns, "lang_pred", "score"]

    def run(batches):
        for batch in batches:
            shares = model.shares(batch[text].tolist()) if model.languages else np.zeros((len(batch), 1))
            best = shares.argmax(axis=1)
            known = batch[ready].to_numpy(bool) & bool(model.languages)
            names = np.array(model.languages or [UNKNOWN], object)
            yield batch.assign(lang_pred=np.where(known, names[best], UNKNOWN), score=np.where(known, shares[np.arange(len(best)), best], 0.0))[order]

    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return wide.mapInPandas(run, schema)


def _fold(n: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageFilter, min_score: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose text is written in a known language.

    Texts without letters go, and those of which the best language contains less
    than ``min_score`` of the n-grams; the columns stay as they are.
    """
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    judged = identify(plain, model, plain.columns[docs.columns.index("text")])
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select(plain.columns).toDF(*docs.columns)
