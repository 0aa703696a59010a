"""Toxic passages as maximum-scoring segments of word log-odds.

Words and word stems score by how much likelier they are in toxic texts; every
other word costs a little, so a high-scoring run of words is a toxic passage.  One linear scan
finds all such segments.  How high a segment scores by chance follows an
extreme-value law, which makes texts of all lengths comparable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.words import ALNUM, slices, stem_hashes
from larkspur.sources.tables import read_table

MAX_DOCUMENTS = 20_000
PRIOR_DOCUMENTS = 30.0
GAP_COST = 0.1
MIN_Z = 3.0
#: Word beginnings of so many bytes score too; inflected and compound words share them.
STEMS = (4, 5, 6, 7, 8)
#: Further uses of a word in one text say nothing new about other texts.
MAX_USES = 5


def maximal_segments(at: list[int], score: list[float], gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as (first, last, score).

    ``at`` are the ascending places with a positive ``score``; every other place
    costs ``gap_cost``.  Each found segment scores above any part or extension of
    it, and together they are found in linear time (Ruzzo and Tompa's stack).
    """
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for i, s in zip(at, score, strict=True):
        low = total - gap_cost * (i - last - 1)
        total, last = low + s, i
        first, high = i, total
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
        found.append((first, i, low, high))
    return [(first, end, high - low) for first, end, low, high in found]


@dataclass
class ToxicityModel:
    """Word scores by hash, the chance law of segment scores and the weights of the final probability."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    weights: np.ndarray

    def segments(self, texts: list[bytes]) -> list[list[tuple[int, int, float]]]:
        """For each text its significant passages: first word, last word, and -ln of the expected number by chance."""
        out: list[list[tuple[int, int, float]]] = []
        for at, upto in slices(texts, 1_000_000):
            out += self._scan(texts[at:upto])
        return out

    def _scan(self, texts: list[bytes]) -> list[list[tuple[int, int, float]]]:
        hashes, offsets = stem_hashes(texts, ALNUM, STEMS)
        if not len(self.words) or not hashes.shape[1]:
            return [[] for _ in texts]
        # A word scores as its best-scoring stem; a bitmap of low bits rules most stems out.
        low = np.zeros(1 << 16, bool)
        low[self.words & np.uint64(0xFFFF)] = True
        best = np.zeros(hashes.shape[1])
        for row in hashes:
            maybe = np.flatnonzero(low[row & np.uint64(0xFFFF)])
            spot = np.minimum(np.searchsorted(self.words, row[maybe]), len(self.words) - 1)
            known = self.words[spot] == row[maybe]
            best[maybe[known]] = np.maximum(best[maybe[known]], self.scores[spot[known]])
        hit = np.flatnonzero(best)
        scores, cuts, out = best[hit], np.searchsorted(hit, offsets), []
        for i in range(len(texts)):
            a, b = cuts[i], cuts[i + 1]
            if a == b:
                out.append([])
                continue
            chance = math.log(GAP_COST * max(1, offsets[i + 1] - offsets[i]))
            found = maximal_segments((hit[a:b] - offsets[i]).tolist(), scores[a:b].tolist(), GAP_COST)
            out.append([(x, y, self.decay * s - chance) for x, y, s in found if self.decay * s > chance])
        return out

    def features(self, texts: list[bytes]) -> np.ndarray:
        """A constant, the best segment's evidence and the evidence of all."""
        rows = [[1.0, max((e for _, _, e in found), default=0.0), math.log1p(sum(e for _, _, e in found))] for found in self.segments(texts)]
        return np.minimum(np.array(rows).reshape(-1, 3), 30.0)

    def probability(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _text(col: str) -> Column:
    return F.encode(F.lower(F.coalesce(F.col(col), F.lit(""))), "UTF-8").alias("text")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Learn from ``docs`` that ``labels`` marks 0 or 1.

    At most about ``max_documents`` texts of either label are read, whole and
    chosen by a hash of the id; equal texts count once, so copies don't make a
    word look toxic.  Each text read stands for all those it was drawn from, so
    scores follow the true mix of labels.  Word scores are log-odds under a Dirichlet prior that is
    worth ``PRIOR_DOCUMENTS`` average texts; words below ``MIN_Z`` standard errors
    score nothing.  Null labels and ids are left out.  Without texts of both labels
    every text gets the share of label 1, or 0.
    """
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
    sizes = {r["y"]: r["count"] for r in marks.groupBy("y").count().collect()}
    share = lambda y: min(1.0, max_documents / max(1, sizes.get(y, 0)))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = marks.where(chance < F.when(F.col("y") == 1, share(1)).otherwise(share(0))).dropDuplicates(["id"]).limit(3 * max_documents)
    # The sample's ids are bounded by max_documents.
    sample = docs.join(F.broadcast(chosen), docs[id_col] == chosen["id"]).select("y", _text(text_col), F.xxhash64(text_col).alias("key"))

    def count(batches):
        for batch in batches:
            for y, part in batch.groupby("y"):
                texts = part["text"].tolist()
                for at, upto in slices(texts, 1_000_000):
                    hashes, offsets = stem_hashes(texts[at:upto], ALNUM, STEMS)
                    each = [np.unique(hashes[:, a:b], return_counts=True) for a, b in zip(offsets, offsets[1:], strict=False)]
                    word, where = np.unique(np.concatenate([w for w, _ in each]), return_inverse=True)
                    n = np.bincount(where, np.concatenate([np.minimum(c, MAX_USES) for _, c in each])).astype(np.int64)
                    real = word != 0
                    # Word 0 stands for the number of texts.
                    yield pd.DataFrame({"y": y, "word": np.append(word[real].view(np.int64), 0), "n": np.append(n[real], upto - at)})

    rows = sample.groupBy("key").agg(F.min("y").alias("y"), F.first("text").alias("text")).select("y", "text")
    counted = rows.mapInPandas(count, "y int, word long, n long").groupBy("word").agg(F.sum(F.col("n") * F.col("y")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("y"))).alias("clean"))
    totals = counted.where("word = 0").first()
    n1, n0 = (totals["toxic"], totals["clean"]) if totals else (0, 0)
    if not n1 or not n0:
        base = math.log((n1 + 1e-3) / (n0 + 1e-3))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, np.array([base, 0.0, 0.0]))
    prior = PRIOR_DOCUMENTS * (F.col("toxic") / share(1) + F.col("clean") / share(0)) / (n1 / share(1) + n0 / share(0))
    odds = lambda n, total: F.log((F.col(n) + prior) / (total + PRIOR_DOCUMENTS))
    scored = counted.where("word != 0 and toxic >= 3").select(
        "word", "clean", (odds("toxic", n1) - odds("clean", n0)).alias("score"), F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error")
    )
    # Words with a score come from the bounded sample.
    table = scored.where((F.col("score") > 0.5) & (F.col("score") >= MIN_Z * F.col("error"))).select("word", "clean", "score").toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    scores, clean = table["score"].to_numpy()[order], table["clean"].to_numpy()[order]
    model = ToxicityModel(words[order], scores, _decay(scores, (clean + 0.5) / (300.0 * n0)), np.zeros(3))

    def features(batches):
        for batch in batches:
            x = model.features(batch["text"].tolist())
            yield pd.DataFrame({"y": batch["y"], "best": x[:, 1], "all": x[:, 2]})

    rounded = rows.mapInPandas(features, "y int, best double, all double").groupBy("y", F.round("best", 1).alias("best"), F.round("all", 1).alias("all")).count()
    grouped = rounded.toArrow().to_pandas()
    model.weights = _logistic(grouped.assign(count=grouped["count"] / grouped["y"].map(share)))
    return model


def _decay(scores: np.ndarray, chances: np.ndarray) -> float:
    """The rate at which high segment scores get rarer in clean text: sum of p * exp(rate * s) is 1."""
    rest = max(1e-9, 1 - chances.sum())
    over = lambda rate: float(np.sum(chances * np.exp(np.minimum(rate * scores, 600)))) + rest * math.exp(-rate * GAP_COST) > 1
    low, high = 0.0, 1.0
    while not over(high) and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if over(mid) and mid > 1e-6 else (mid, high)
    return max(low, 1e-3)


def _logistic(rows: pd.DataFrame, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression over grouped rows, by Newton steps."""
    x = np.column_stack([np.ones(len(rows)), rows["best"], rows["all"]])
    y, n, w = rows["y"].to_numpy(float), rows["count"].to_numpy(float), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), x.T @ (n * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``passages``.

    ``passages`` lists the significant segments as first and last word (from 0) and
    evidence.  Whole texts are scored; null and empty ones have no passage.
    Columns of ``docs`` with these names are replaced.
    """
    kept = docs.drop("score", "passages")
    order = [*kept.columns, "score", "passages"]

    def run(batches):
        for batch in batches:
            texts = batch["_lowered_text"].tolist()
            passages = [[{"first": int(a), "last": int(b), "evidence": float(e)} for a, b, e in found] for found in model.segments(texts)]
            yield batch.assign(score=model.probability(texts), passages=passages)[order]

    made = "array<struct<first:int,last:int,evidence:double>>"
    schema = kept.withColumns({"score": F.lit(0.0), "passages": F.lit(None).cast(made)}).schema
    return kept.withColumn("_lowered_text", _text(text_col)).mapInPandas(run, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with their own columns."""
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    judged = score_toxicity(plain, model, plain.columns[docs.columns.index("text")])
    return judged.where(F.col("score") < limit).select(plain.columns).toDF(*docs.columns)
