"""Near-duplicate texts by circulant MinHash and exact verification.

Two permutations make all signature values: the first scatters a text's word
shingles, the second is applied after shifting them by 0, 1, 2 ... places.  Texts
that agree on a band of values are candidates.  Candidates that hang together are
compared on their full shingle sets, large groups of them block by block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components, smallest_linked
from larkspur.llm.storage import stored
from larkspur.llm.words import SPACED, mix, slices, word_hashes
from larkspur.sources.tables import read_table

BANDS = 24
BAND_ROWS = 4
#: Shingles of one block of texts that are compared in one task; each text counts ``TEXT_WEIGHT`` more.
BLOCK_SHINGLES = 250_000
TEXT_WEIGHT = 500
#: Shingles that fewer texts of a block share are counted pair by pair, others by a matrix product.
_COMMON = 32


def _permute(x: np.ndarray) -> np.ndarray:
    """The second permutation, of 32-bit numbers; changes ``x``."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word shingles of each text."""
    words, offsets = word_hashes(texts, SPACED)
    # Unrelated odd factors; with related ones, words in another order could sum up to the same.
    odd = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    run = max(0, len(words) - width + 1)
    shingles = np.zeros(run, np.uint64)
    for i in range(width):
        shingles += words[i : i + run] * odd[i]
    shingles = mix(shingles)
    out = []
    for a, b in zip(offsets, offsets[1:], strict=False):
        if b - a >= width:
            out.append(np.unique(shingles[a : b - width + 1]))
        elif b > a:  # a short text is one shingle, of its own length
            whole = np.array([sum(int(w) * int(c) for w, c in zip(words[a:b], odd, strict=False)) + int(b - a)], dtype=object) % (1 << 64)
            out.append(mix(whole.astype(np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The ``size`` circulant MinHash values of each set that isn't empty."""
    out = np.zeros((len(sets), size), np.uint32)
    at = 0
    while at < len(sets):
        upto, held = at, 0
        while upto < len(sets) and held < 100_000:  # a block that stays in the processor's cache
            held += len(sets[upto])
            upto += 1
        full = [i for i in range(at, upto) if len(sets[i])]
        if full:
            base = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
            starts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in full])[:-1]])
            for k in range(size):
                out[full, k] = np.minimum.reduceat(_permute(base + np.uint32(k)), starts)
        at = upto
    return out


def _describe(width: int, bands: int, rows: int):
    """Per text: size and fingerprint of its set, and the keys of its bands."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for at, upto in slices(texts, 2_000_000):
                sets = shingle_sets(texts[at:upto], width)
                values = signatures(sets, bands * rows).reshape(len(sets), bands, rows)
                keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), bands)).copy()
                for i in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[at:upto],
                    "n_shingles": [len(s) for s in sets],
                    "content": [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets],
                    "bands": list(keys.view(np.int64)),
                })

    return run


def _with_sets(width: int):
    """Replace texts by the sorted hashes of their shingles."""

    def run(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for at, upto in slices(texts, 2_000_000):
                sets = [s.view(np.int64) for s in shingle_sets(texts[at:upto], width)]
                yield batch.iloc[at:upto].drop(columns="text").assign(shingles=sets)

    return run


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set on the left with every set on the right."""
    total = np.zeros((len(left), len(right)), np.int32)
    rows, columns = (np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right))
    _, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    a, b = place[: len(rows)], place[len(rows) :]
    uses_a, uses_b = (np.bincount(x, minlength=place.max() + 1) for x in (a, b))
    common = np.flatnonzero(np.minimum(uses_a, uses_b) >= _COMMON)
    for at in range(0, len(common), 2_048):
        spot = np.full(len(uses_a), -1)
        spot[common[at : at + 2_048]] = np.arange(len(common[at : at + 2_048]))
        sides = []
        for keys, row, n in ((a, rows, len(left)), (b, columns, len(right))):
            here = spot[keys] >= 0
            side = np.zeros((n, 2_048), np.float32)
            side[row[here], spot[keys[here]]] = 1
            sides.append(side)
        total += (sides[0] @ sides[1].T).astype(np.int32)
    rare = (np.minimum(uses_a, uses_b) > 0) & (np.minimum(uses_a, uses_b) < _COMMON)
    order = np.argsort(b, kind="stable")
    starts = np.cumsum(uses_b) - uses_b
    mine = np.flatnonzero(rare[a])
    ends = np.cumsum(uses_b[a[mine]])
    at = 0
    while at < len(mine):  # a few million pairs at a time
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 4_000_000, "right")))
        part = a[mine[at:upto]]
        n = uses_b[part]
        partner = columns[order[np.repeat(starts[part], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]]
        total += np.bincount(np.repeat(rows[mine[at:upto]], n) * len(right) + partner, minlength=total.size).reshape(total.shape).astype(np.int32)
        at = upto
    return total


def _confirm(percent: int):
    """Links of one pair of blocks, each text to the smallest id it hangs together with."""

    def join(part: pd.DataFrame) -> pd.DataFrame:
        first = part["own"] == part["i"].iloc[0]
        left, right = part[first], part if first.all() else part[~first]
        if not len(left) or len(part) < 2:
            return pd.DataFrame({"a": [], "b": []})
        a, b = (side["node"].to_numpy() for side in (left, right))
        both = shared_shingles(left["shingles"].tolist(), right["shingles"].tolist())
        union = left["shingles"].str.len().to_numpy()[:, None] + right["shingles"].str.len().to_numpy()[None, :] - both
        root_a, root_b = smallest_linked(100 * both.astype(np.int64) >= percent * union, a, b)
        links = pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([root_a, root_b])})
        return links[links["a"] != links["b"]]

    return join


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    A-Z count as a-z and words end at ASCII white space.  A text's set holds its
    distinct ``width``-word shingles; a shorter text is one shingle, and a null or
    blank text has an empty set, links with nothing and is kept.  Texts are linked
    when their sets share at least ``percent`` per cent of their union; a component
    is named by its smallest id.  Rows that repeat an id count as one text of the
    graph, rows without an id are kept.  With the default bands a pair just at the
    limit stays unseen three times in a million.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    described = stored(source.mapInPandas(_describe(width, bands, band_rows), "doc_id long, n_shingles long, content binary, bands array<long>"), "signatures")
    # Equal sets are one node, named by its smallest id.
    nodes = described.where("content is not null and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    spread = nodes.select("node", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("a")).where("size > 1")
    candidates = connected_components(spread.join(shared, "band").select("a", F.col("node").alias("b")))
    copies = described.where("content is not null and doc_id is not null").join(nodes.select("content", "node"), "content").select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    links = stored(_confirmed_links(source, nodes.select("node", "n").join(candidates, "node"), width, percent), "links")
    groups = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    placed = described.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _confirmed_links(source: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all texts of each candidate group whose sets are alike enough."""
    weight = F.col("n") + TEXT_WEIGHT
    sized = candidates.groupBy("component").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks"), F.sum(weight).alias("weight"))
    sized = stored(sized, "groups")
    # Groups that fit in one block share tasks with others.
    small = sized.where("blocks = 1").agg(F.sum("weight")).first()[0] or 0
    tasks = -(-small // BLOCK_SHINGLES)
    group = F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(max(1, tasks)))).otherwise(F.col("component"))
    placed = candidates.join(sized, "component").select(F.col("node").alias("doc_id"), group.alias("group"), "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("own"))
    sets = source.join(placed, "doc_id").withColumnRenamed("doc_id", "node").select("node", "group", "blocks", "own", "text")
    sets = sets.mapInPandas(_with_sets(width), "node long, group long, blocks long, own long, shingles array<long>")
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = met.select("node", "group", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles")
    return pairs.groupBy("group", "i", "j").applyInPandas(_confirm(percent), "a long, b long")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, root, "documents"), width=4)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group (five-word shingles): that with the smallest id.

    Rows are grouped by their texts alone, so repeated rows and rows without an id
    are copies like any others, and unlike texts that share an id all stay.  A row
    without an id is kept only where no other of its group has one.
    """
    # Rows of equal id and text have one key.
    keyed = docs.withColumn("_row", F.xxhash64(id_col, "text"))
    groups = near_duplicates(keyed, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    named = groups.join(keyed.select("_row", F.col(id_col).alias("id")).distinct(), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "_row")).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
