"""A Merkle manifest of a table: every row's proof, computed where the row lies.

Rows become leaves of one tree per group, and the groups' roots leaves of a last tree.
Aligned blocks of leaves are hashed on their own.  Then blocks whose numbers differ in
one digit swap the roots they hold, digit by digit, and each of them hashes the common
parent: after the last exchange every block knows the root and all siblings on its way
there, so no second pass carries proofs down again.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.sources.tables import read_table

#: Children of a node, and levels of the tree that one block computes alone.
FANOUT = 8
HEIGHT = 4
#: Groups whose proofs, a few KB each, may be broadcast.
_FEW_GROUPS = 2_000
_DIGEST = 64
_STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def _levels(leaves: str, fanout: int, height: int, alone: bool) -> list[str]:
    """The digests of each level of a block, joined; the last is its root.

    A block that is a whole tree ends at its single node, others have ``height`` levels above the leaves.
    """
    levels, width = [leaves], fanout * _DIGEST
    while len(levels) <= height and not (alone and len(levels[-1]) == _DIGEST):
        below = levels[-1]
        levels.append("".join(_hash(below[i : i + width]) for i in range(0, len(below), width)))
    return levels


def _siblings(levels: list[str], leaf: int, fanout: int):
    """The digests before and after a leaf's ancestors in their families, from the leaf upwards."""
    for level in levels[:-1]:
        first = leaf // fanout * fanout * _DIGEST
        at = leaf * _DIGEST
        yield level[first:at], level[at + _DIGEST : first + fanout * _DIGEST]
        leaf //= fanout


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the 0-based place within ``grp`` by ``order``, and ``total``, the group's size."""
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = ["grp", *order, "_tie"]
    # Row numbers hold the partition in their upper bits; stored, both uses below see the same ones.
    ordered = stored(tied.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()).drop("_tie"), "leaves")
    ordered = ordered.withColumn("_part", F.shiftright("_row", 33))
    runs = ordered.groupBy("grp", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("grp")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = runs.select("grp", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("total"))
    return ordered.join(offsets, ["grp", "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _with_roots(fanout: int, height: int):
    def run(batches):
        for batch in batches:
            alone = batch["total"] <= fanout**height
            yield batch.assign(hash=[_levels(x, fanout, height, a)[-1] for x, a in zip(batch["leaves"], alone, strict=True)]).drop(columns="leaves")

    return run


def _exchanged(nodes: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: blocks swap roots of ``span`` blocks each with their family and move up to the parent."""
    place = F.floor(F.col("block") / span).cast("long")
    low = F.col("block") % span
    last = F.floor((F.col("blocks") - 1) / span).cast("long")
    # The last root may stand for fewer blocks than the others; these serve all partners in turn.
    size = F.when(place == last, F.col("blocks") - last * span).otherwise(F.lit(span))
    meets = F.when(place % fanout == 0, F.array(low)).otherwise(F.sequence(low, F.lit(span - 1).cast("long"), size))
    sent = nodes.withColumns({"digit": (place % fanout).cast("int"), "family": F.floor(place / fanout), "own": low}).withColumn("low", F.explode(meets))
    member = F.struct("digit", "hash", (F.col("own") == F.col("low")).alias("stays"), "block", "steps")
    met = sent.groupBy("grp", "blocks", "family", "low").agg(F.array_sort(F.collect_list(member)).alias("all"))
    joined = lambda members: F.array_join(F.transform(members, lambda m: m["hash"]), "")
    one = met.withColumn("me", F.explode(F.filter("all", lambda m: m["stays"])))
    step = F.struct(
        joined(F.filter("all", lambda m: m["digit"] < F.col("me.digit"))).alias("before"),
        joined(F.filter("all", lambda m: m["digit"] > F.col("me.digit"))).alias("after"),
    )
    done = F.col("blocks") <= span  # the group already has its root
    return one.select(
        "grp", F.col("me.block").alias("block"), "blocks",
        F.when(done, F.col("me.hash")).otherwise(F.sha2(joined(F.col("all")), 256)).alias("hash"),
        F.when(done, F.col("me.steps")).otherwise(F.array_append("me.steps", step)).alias("steps"),
    )


def _trees(rows: DataFrame, order: list[str], fanout: int, height: int) -> DataFrame:
    """One row per block of leaves: ``grp``, ``block``, ``total``, ``items``, ``leaves``, ``steps`` above it and the tree's ``hash``."""
    size = fanout**height
    carried = [c for c in rows.columns if c != "grp"]
    blocks = _numbered(rows, order).groupBy("grp", F.floor(F.col("at") / size).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("at", *carried))).alias("items")
    )
    blocks = stored(blocks.withColumn("leaves", F.array_join("items.leaf", "")), "blocks")
    roots = blocks.select("grp", "block", "total", "leaves").mapInPandas(_with_roots(fanout, height), "grp string, block long, total long, hash string")
    nodes = roots.select("grp", "block", F.ceil(F.col("total") / size).alias("blocks"), "hash", F.array().cast(_STEPS).alias("steps"))
    most, span = blocks.agg(F.max("block")).first()[0] or 0, 1
    while span <= most:
        nodes = _exchanged(nodes, span, fanout)
        span *= fanout
    return blocks.join(stored(nodes, "roots").drop("blocks"), ["grp", "block"])


def _fold(digest: str, steps) -> str:
    for before, after in steps:
        digest = _hash(before + digest + after)
    return digest


def _group_proofs(fanout: int, height: int):
    """Per group: the steps from its root to the table's root."""

    def run(batches):
        for batch in batches:
            rows = []
            for b in batch.itertuples():
                levels = _levels(b.leaves, fanout, height, b.total <= fanout**height)
                above = [(s["before"], s["after"]) for s in b.steps]
                for i, name in enumerate(b.names):
                    steps = [*_siblings(levels, i, fanout), *above]
                    rows.append((name, [{"before": x, "after": y} for x, y in steps], b.hash))
            yield pd.DataFrame(rows, columns=["grp", "top", "root"])

    return run


def _row_proofs(fanout: int, height: int):
    """Per leaf: the digest of its siblings, and the root that the received leaf leads to."""

    def run(batches):
        for batch in batches:
            for b in batch.itertuples():
                levels = _levels(b.leaves, fanout, height, b.total <= fanout**height)
                above = [(s["before"], s["after"]) for s in [*b.steps, *b.top]]
                rows = []
                for i, received in enumerate(b.received):
                    steps = [*_siblings(levels, i, fanout), *above]
                    rows.append((b.leaves[i * _DIGEST : (i + 1) * _DIGEST], b.hash, b.root, _hash("".join(x + y for x, y in steps)), _fold(received, steps)))
                made = pd.DataFrame(rows, columns=["leaf", "subroot", "root", "proof_sha256", "folded_root"])
                made.insert(0, "id", pd.Series(b.ids, dtype=object))
                yield made

    return run


def merkle_manifest(
    rows: DataFrame, id_col: str, group: str, leaf: Column, received: Column | None = None, fanout: int = FANOUT, height: int = HEIGHT
) -> DataFrame:
    """One row per row of ``rows``: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``leaf`` is the hash of a row, as from :func:`leaf_hash`.  Within each ``group``
    leaves ascend by id (null first, ties by hash); every ``fanout`` neighbours, the last
    ones fewer, are hashed together until one node is left, the ``subroot``.  Subroots,
    ordered by group (null first), lead to ``root`` in the same way.  ``proof_sha256``
    hashes all siblings on the way, from left to right and upwards.

    ``received`` is the hash of the row as it arrived somewhere, ``leaf`` by default;
    ``folded_root`` is the root that it leads to with the original siblings, and
    ``verified`` says whether that is ``root``.  Repeated rows are leaves of their own;
    an empty table gives no rows.  A block covers ``fanout ** height`` leaves.
    """
    # A prefix keeps null groups apart from others, and first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(name.alias("grp"), F.col(id_col).alias("id"), leaf.alias("leaf"), (leaf if received is None else received).alias("received"))
    trees = stored(_trees(leaves, ["id", "leaf"], fanout, height), "trees")
    subroots = trees.where("block = 0").select(F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("hash").alias("leaf"))
    top = _trees(subroots, ["name"], fanout, height).select("total", "leaves", "steps", "hash", F.col("items.name").alias("names"))
    top = top.mapInPandas(_group_proofs(fanout, height), f"grp string, top {_STEPS}, root string")
    # One group may hold most rows, so that a join by group would bring them to one task.
    top = F.broadcast(top) if subroots.count() <= _FEW_GROUPS else top
    ready = trees.join(top, "grp").select("total", "leaves", "steps", "hash", "top", "root", F.col("items.id").alias("ids"), F.col("items.received").alias("received"))
    kind = rows.schema[id_col].dataType.simpleString()
    made = ready.mapInPandas(_row_proofs(fanout, height), f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return made.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the ``documents`` table, with one tree per language."""
    docs = read_table(spark, root, "documents")
    return merkle_manifest(docs, "doc_id", "lang", leaf_hash(*map(F.col, DOCUMENT_FIELDS)))
