"""Removal of long passages that occur more than once, in any document.

A passage repeats if a string of a fixed length starts at two places.  Suffix
arrays put equal beginnings next to each other; as only matches of the full length
count, the arrays here order suffixes by the fingerprint of that many bytes.  New
batches of suffixes are sorted, merge-scanned against a family of older arrays
whose sizes grow geometrically, and merged into it.

To keep most suffixes out of the arrays, each start is given the smallest hash
among the short strings inside its passage.  Equal passages have equal smallest
hashes at equal distances, so starts whose smallest hash is unique can't repeat, and
the neighbouring starts around one are first compared as one longer string.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.llm.words import _powers, mix, slices
from larkspur.sources.tables import read_table

#: Suffixes per task, and suffixes of one seed that may share a task.
TASK_SUFFIXES = 1_000_000
SEED_SUFFIXES = 250_000
#: Bytes of text that are fingerprinted at once.
_PIECE = 125_000
_PLACE = np.uint64((1 << 23) - 1)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_RUN = "h1 long, h2 long, lo int, hi int"


class Prints:
    """Fingerprints of all substrings of a buffer."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, np.uint8)
        up, self.down = _powers(1 << max(20, len(raw).bit_length()))
        self.total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_VALUES[raw] * up[: len(raw)], out=self.total[1:])

    def of(self, start, end) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def row(self, start: int, stop: int, length: int) -> np.ndarray:
        """Fingerprints of the strings of ``length`` bytes that start in a range."""
        return mix((self.total[start + length : stop + length] - self.total[start:stop]) * self.down[start:stop])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(x) - width + 1
    full = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(x)] = x
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _pieces(texts: list[bytes], length: int):
    """Buffers of joined short texts, or of one part of a long text: data, and per text (row, offset, first, size)."""
    for at, upto in slices(texts, _PIECE):
        # Only the last text of a slice can be long; it never joins the others.
        last = upto - 1
        short = last if len(texts[last]) > _PIECE else upto
        held, offset = [], 0
        for i in range(at, short):
            held.append((i, 0, offset, len(texts[i])))
            offset += len(texts[i])
        if held:
            yield b"".join(texts[at:short]), held
        if short == last:
            for start in range(0, len(texts[last]) - length + 1, _PIECE):
                data = texts[last][start : start + _PIECE + length - 1]
                yield data, [(last, start, 0, len(data))]


def _runs(length: int, seed: int):
    """Runs of starts whose smallest seed hash is at the same place, and a fingerprint of all text a run covers."""

    def run(batches):
        for batch in batches:
            texts, h1, h2 = batch["text"].tolist(), batch["h1"].to_numpy(), batch["h2"].to_numpy()
            for data, parts in _pieces(texts, length):
                if len(data) < length:
                    continue
                prints = Prints(data)
                # The low bits hold the place, so the leftmost of equal hashes is taken.
                seeds = prints.row(0, len(data) - seed + 1, seed) & ~_PLACE
                low = _lowest(seeds | np.arange(len(seeds), dtype=np.uint64), length - seed + 1)
                turn = np.ones(len(low) + 1, bool)
                turn[1:-1] = low[1:] != low[:-1]
                good = [(i, base, first, first + size - length) for i, base, first, size in parts if size >= length]
                if not good:
                    continue
                rows, bases, firsts, lasts = np.array(good, np.int64).T
                turn[firsts] = turn[lasts + 1] = True
                lo = np.flatnonzero(turn)
                hi = np.append(lo[1:], len(low)) - 1
                text = np.searchsorted(firsts, lo, "right") - 1
                inside = (text >= 0) & (lo < len(low)) & (lo <= lasts[text])
                lo, hi, text = lo[inside], hi[inside], text[inside]
                yield pd.DataFrame({
                    "h1": h1[rows[text]], "h2": h2[rows[text]],
                    "lo": lo - firsts[text] + bases[text], "hi": hi - firsts[text] + bases[text],
                    "seed": (low[lo] & ~_PLACE).view(np.int64), "whole": prints.of(lo, hi + length).view(np.int64),
                })

    return run


class SuffixArrays:
    """Sorted arrays of suffix fingerprints, each at least twice as long as the next."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, prints: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Take in a batch; the places, new or old, that are now known to repeat and weren't before."""
        order = np.argsort(prints, kind="stable")
        prints, places = prints[order], places[order]
        fresh = np.ones(len(prints), bool)
        fresh[1:] = prints[1:] != prints[:-1]
        group = np.cumsum(fresh) - 1
        first = np.flatnonzero(fresh)
        repeated = np.bincount(group, minlength=len(first)) > 1
        found, keys = [], prints[first]
        for known, owner, told in self.levels:
            spot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            same = known[spot] == keys
            repeated |= same
            hit = spot[same]
            found.append(owner[hit[~told[hit]]])
            told[hit] = True
        found.append(places[repeated[group]])
        self.levels.append((keys, places[first], repeated))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            a, b = self.levels.pop(), self.levels.pop()
            merged = np.concatenate([b[0], a[0]])
            order = np.argsort(merged, kind="stable")
            self.levels.append((merged[order], *(np.concatenate([b[i], a[i]])[order] for i in (1, 2))))
        return np.concatenate(found)


def _match(batches):
    """Rows of packed fingerprints in, runs of repeated starts out."""
    arrays, owners, count = SuffixArrays(), [], 0
    for batch in batches:
        if not len(batch):
            continue
        prints = [np.frombuffer(x, np.uint64) for x in batch["prints"]]
        starts = [np.frombuffer(x, np.int32) if x is not None else lo + np.arange(len(p)) for x, lo, p in zip(batch["starts"], batch["lo"], prints, strict=True)]
        rows = np.repeat(np.arange(count, count + len(batch)), [len(p) for p in prints])
        owners.append(batch[["h1", "h2", "span"]].to_numpy(np.int64))
        count += len(batch)
        places = np.sort(arrays.add(np.concatenate(prints), (rows << 32) | np.concatenate(starts)))
        if not len(places):
            continue
        owners = [np.concatenate(owners)]
        turn = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        lo, hi = places[turn], places[np.append(turn[1:], len(places)) - 1]
        of, lo, hi = owners[0][lo >> 32], lo & 0x7FFFFFFF, hi & 0x7FFFFFFF
        yield pd.DataFrame({"h1": of[:, 0], "h2": of[:, 1], "lo": lo, "hi": hi + of[:, 2]})


def _repeated(packed: DataFrame, suffixes: int) -> DataFrame:
    """Match packed suffixes, task by task; equal ones share a ``bucket``."""
    spark = packed.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(suffixes / TASK_SUFFIXES))
    return packed.repartition(tasks, "bucket").select("h1", "h2", "lo", "span", "starts", "prints").mapInPandas(_match, _RUN)


def _suffixes(length: int):
    """Fingerprints of all starts in the open runs of each text, packed by run."""

    def run(batches):
        seen = set()
        for batch in batches:
            out = []
            for text, h1, h2, runs in zip(batch["text"], batch["h1"], batch["h2"], batch["runs"], strict=True):
                if (h1, h2) in seen:  # copies of a text are known to repeat
                    continue
                seen.add((h1, h2))
                prints, origin, end = None, 0, 0
                for r in sorted(runs, key=lambda r: r["lo"]):
                    lo, hi, parts = r["lo"], r["hi"], r["parts"]
                    if prints is None or hi + length > end:
                        origin, end = lo, min(len(text), lo + _PIECE)
                        prints = Prints(text[origin:end])
                    row = prints.row(lo - origin, hi + 1 - origin, length)
                    if parts == 1:
                        out.append((r["seed"], h1, h2, lo, 0, None, row.tobytes()))
                        continue
                    part = row % np.uint64(parts)
                    for p in np.unique(part):
                        at = np.flatnonzero(part == p)
                        out.append((int(mix(np.array([r["seed"]]).view(np.uint64) + p).view(np.int64)[0]), h1, h2, lo, 0, (lo + at).astype(np.int32).tobytes(), row[at].tobytes()))
                if len(out) > 5_000:
                    yield pd.DataFrame(out, columns=_PACKED_NAMES)
                    out = []
            yield pd.DataFrame(out, columns=_PACKED_NAMES)

    return run


_PACKED = "bucket long, h1 long, h2 long, lo int, span int, starts binary, prints binary"
_PACKED_NAMES = [field.split()[0] for field in _PACKED.split(", ")]


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Runs of starts of repeated strings: ``h1``, ``h2``, ``lo``, ``hi``; ``texts`` has ``h1``, ``h2``, ``text``."""
    seed = max(1, length // 4)
    runs = stored(texts.where(F.length("text") >= length).select("h1", "h2", "text").mapInPandas(_runs(length, seed), f"{_RUN}, seed long, whole long"), "runs")
    seeds = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # At most a thousand seeds can have more than a thousandth of all rows each.
    common = F.broadcast(stored(seeds.where(F.col("uses") * 1_000 > runs.count()), "seeds"))
    shared = runs.join(common, "seed").unionByName(runs.join(common, "seed", "left_anti").join(seeds, "seed"))
    # Copies of a text have equal rows; they are joined into one that is known to repeat.
    open_runs = stored(shared.groupBy(*runs.columns).agg(F.count(F.lit(1)).alias("copies"), F.max("uses").alias("uses")), "runs")
    copied = open_runs.where("copies > 1").select("h1", "h2", "lo", "hi")
    # A copied text stands twice for the others, once for each of two equal rows.
    twice = F.explode(F.when(F.col("copies") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    packed = open_runs.select(
        F.col("whole").alias("bucket"), "h1", "h2", "lo", (F.col("hi") - F.col("lo")).alias("span"), F.lit(None).cast("binary").alias("starts"),
        F.unhex(F.lpad(F.hex("whole"), 16, "0")).alias("prints"), twice.alias("turn"),
    )
    long_ones = stored(_repeated(packed, 2 * open_runs.count()), "repeats")
    # Where runs of one seed differ, their single starts are compared; equal runs send one of them.
    different = open_runs.groupBy("seed", "whole").agg(F.min(F.struct("h1", "h2", "lo", "hi")).alias("run"), F.max("uses").alias("uses"))
    several = different.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # Starts of a very common seed are dealt out by fingerprint as well.
    parts = F.ceil(F.col("uses") * (length - seed + 1) / SEED_SUFFIXES).cast("int").alias("parts")
    rest = different.join(several, "seed").select("run.*", "seed", parts)
    per_text = stored(rest.groupBy("h1", "h2").agg(F.collect_list(F.struct("lo", "hi", "seed", "parts")).alias("runs")), "open")
    suffixes = per_text.select(F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["hi"] - r["lo"] + 1))).first()[0] or 0
    short_ones = _repeated(texts.select("h1", "h2", "text").join(per_text, ["h1", "h2"]).mapInPandas(_suffixes(length), _PACKED), suffixes)
    return copied.unionByName(long_ones).unionByName(stored(short_ones, "repeats"))


def _cut(length: int, as_text: bool):
    """Texts without their repeated bytes; as text, without characters that a cut left incomplete."""

    def run(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch["_text"], batch["_runs"], strict=True):
                kept, at, removed, spans = [], 0, 0, 0
                end = -1
                for lo, hi in sorted((r["lo"], r["hi"] + length) for r in (runs if runs is not None else [])):
                    spans += lo > end
                    if lo > at:
                        kept.append(text[at:lo])
                    removed += max(0, hi - max(at, lo))
                    at, end = max(at, hi), max(end, hi)
                left = b"".join([*kept, text[at:]])
                rows.append((left.decode("utf-8", "ignore") if as_text else left, removed, spans))
            made = pd.DataFrame(rows, columns=["_kept", "_n_removed", "_n_spans"])
            yield pd.concat([batch.drop(columns=["_text", "_runs"]).reset_index(drop=True), made], axis=1)

    return run


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", as_text: bool = False) -> DataFrame:
    """``docs`` without its text, but with ``_kept``, ``_n_removed`` and ``_n_spans``.

    Every byte covered by a string of ``length`` bytes that also starts at another
    place, in the same or any other text, is removed; strings are judged on the
    input and overlap freely.  ``_kept`` holds the remaining UTF-8 bytes, joined (as a
    string on request), ``_n_spans`` counts maximal removed runs.  A null text is
    empty.  Repeated rows are copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keys = lambda df: df.withColumns({"h1": F.xxhash64("_text"), "h2": F.xxhash64(F.lit(1), "_text")})
    spans = repeated_spans(keys(docs.select(text.alias("_text"))).withColumnRenamed("_text", "text"), length)
    runs = spans.distinct().groupBy(F.col("h1").alias("_h1"), F.col("h2").alias("_h2")).agg(F.collect_list(F.struct("lo", "hi")).alias("_runs"))
    rest = docs.withColumn("_text", text).drop(text_col).withColumns({"_h1": F.xxhash64("_text"), "_h2": F.xxhash64(F.lit(1), "_text")})
    joined = rest.join(runs, ["_h1", "_h2"], "left").drop("_h1", "_h2")
    made = {"_kept": F.lit("") if as_text else F.lit(b""), "_n_removed": F.lit(0).cast("long"), "_n_spans": F.lit(0).cast("long")}
    return joined.mapInPandas(_cut(length, as_text), joined.drop("_text", "_runs").withColumns(made).schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere.

    ``text`` is the remaining text; U+FFFD stands where a cut left part of a character,
    while ``kept_sha256`` is that of the exact bytes.
    """
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    size = (F.length("_kept") + F.col("_n_removed")).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), F.col("_n_removed").alias("n_removed"), F.col("_n_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("_kept").cast("string")).alias("text"))


def strip_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, all rows and columns kept.

    A character that a cut leaves incomplete is dropped; a null text stays null.
    ``n_chars``, where there is one, is counted anew.
    """
    cut = remove_repeats(docs.withColumn("_missing", F.col("text").isNull()), length, as_text=True)
    cut = cut.withColumn("text", F.when(~F.col("_missing"), F.col("_kept")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)
