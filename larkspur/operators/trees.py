"""Exact decision trees and forests for binary labels, grown as Spark aggregates.

Rows carry the id of the node they sit in (per tree). One growth step is one
job for all open nodes of all trees: feature values are exploded, class
weights are summed per (tree, node, feature, value), running sums over the
sorted distinct values give the counts on each side of every midpoint, and
the best split per node is a ``min`` over (impurity, feature, threshold).
Only node summaries come back to the driver; rows are re-labelled with a
projection and checkpointed between steps so lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.random import uniform
from larkspur.operators.metrics import weighted_entropy, weighted_gini


def impurity(kind: str, c0: Column, c1: Column) -> Column:
    return weighted_entropy([c0, c1]) if kind == "entropy" else weighted_gini([c0, c1])


def split_candidates(rows: DataFrame, keys: list[str], features: str = "features", label: str = "label",
                     weight: str | None = None, feature_filter: Column | None = None) -> DataFrame:
    """Every midpoint between adjacent distinct values of every feature within each group of ``keys``.

    Returns keys, feature, threshold, left_0, left_1, right_0, right_1.
    """
    w = F.col(weight) if weight else F.lit(1)
    exploded = rows.select(*keys, F.posexplode(features).alias("feature", "value"), F.col(label).alias("_y"), w.alias("_w"))
    if feature_filter is not None:
        exploded = exploded.where(feature_filter)
    counts = exploded.groupBy(*keys, "feature", "value").agg(
        F.sum(F.when(F.col("_y") == 0, F.col("_w")).otherwise(0)).alias("c0"),
        F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0)).alias("c1"),
    )
    by_feature = Window.partitionBy(*keys, "feature")
    running = by_feature.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = counts.select(
        *keys, "feature", "value",
        F.sum("c0").over(running).alias("left_0"),
        F.sum("c1").over(running).alias("left_1"),
        F.sum("c0").over(by_feature).alias("_t0"),
        F.sum("c1").over(by_feature).alias("_t1"),
        F.lead("value").over(by_feature.orderBy("value")).alias("_next"),
    ).where(F.col("_next").isNotNull())
    return scanned.select(
        *keys, F.col("feature").cast("int").alias("feature"),
        ((F.col("value") + F.col("_next")) / 2.0).alias("threshold"),
        "left_0", "left_1",
        (F.col("_t0") - F.col("left_0")).alias("right_0"),
        (F.col("_t1") - F.col("left_1")).alias("right_1"),
    )


def with_impurities(cands: DataFrame) -> DataFrame:
    l0, l1, r0, r1 = (F.col(c) for c in ("left_0", "left_1", "right_0", "right_1"))
    return cands.withColumn("gini", impurity("gini", l0, l1) + impurity("gini", r0, r1)).withColumn(
        "entropy", impurity("entropy", l0, l1) + impurity("entropy", r0, r1)
    )


def best_splits(cands: DataFrame, keys: list[str], kind: str = "entropy") -> DataFrame:
    """Per group: the split with the lowest summed child impurity, ties to lower feature then threshold."""
    l0, l1, r0, r1 = (F.col(c) for c in ("left_0", "left_1", "right_0", "right_1"))
    score = impurity(kind, l0, l1) + impurity(kind, r0, r1)
    best = F.min(F.struct(score.alias("score"), F.col("feature"), F.col("threshold"), l0, l1, r0, r1))
    return cands.groupBy(*keys).agg(best.alias("b")).select(*keys, "b.*")


@dataclass
class Node:
    node_id: int
    depth: int
    n0: float
    n1: float
    impurity: float
    feature: int | None = None
    threshold: float | None = None
    left_id: int | None = None
    right_id: int | None = None
    split: dict | None = field(default=None, repr=False)

    @property
    def n(self) -> float:
        return self.n0 + self.n1

    @property
    def prediction(self) -> int:
        return 1 if self.n1 > self.n0 else 0


def _node_stats(kind: str, n0: float, n1: float) -> float:
    import math

    n = n0 + n1
    if n <= 0:
        return 0.0
    if kind == "gini":
        return (n0 * (n - n0) + n1 * (n - n1)) / n
    return -sum(c * math.log(c / n) for c in (n0, n1) if c > 0)


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _route(rows: DataFrame, splits: list[tuple], tree_col: str | None) -> DataFrame:
    """Move rows of split nodes to their children: (tree, node, feature, threshold, left, right)."""
    node = F.col("node_id")
    expr = node
    for tree, node_id, feat, thr, left, right in reversed(splits):
        cond = node == node_id
        if tree_col is not None:
            cond = cond & (F.col(tree_col) == tree)
        expr = F.when(cond & (F.col("features")[feat] <= F.lit(thr)), F.lit(left)).when(cond, F.lit(right)).otherwise(expr)
    return rows.withColumn("node_id", expr)


def grow_best_first(rows: DataFrame, max_leaves: int = 7, kind: str = "entropy", min_to_split: int = 2) -> list[Node]:
    """One tree: repeatedly split the leaf whose split lowers impurity most (ties to the smaller id)."""
    work = _checkpointed(rows.select("features", F.col("label").cast("int").alias("label"), F.lit(0).alias("node_id")))
    c0, c1 = work.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    nodes = {0: Node(0, 0, float(c0), float(c1), _node_stats(kind, c0, c1))}

    def search(ids: list[int]) -> None:
        open_ids = [i for i in ids if nodes[i].impurity > 0 and nodes[i].n >= min_to_split]
        if not open_ids:
            return
        part = work.where(F.col("node_id").isin(open_ids))
        for r in best_splits(split_candidates(part, ["node_id"]), ["node_id"], kind).collect():
            nodes[r["node_id"]].split = r.asDict()

    search([0])
    next_id = 1
    while sum(1 for n in nodes.values() if n.left_id is None) < max_leaves:
        candidates = [n for n in nodes.values() if n.left_id is None and n.split is not None]
        if not candidates:
            break
        target = min(candidates, key=lambda n: (n.split["score"] - n.impurity, n.node_id))
        s = target.split
        target.feature, target.threshold = int(s["feature"]), float(s["threshold"])
        target.left_id, target.right_id = next_id, next_id + 1
        for child_id, a, b in ((next_id, s["left_0"], s["left_1"]), (next_id + 1, s["right_0"], s["right_1"])):
            nodes[child_id] = Node(child_id, target.depth + 1, float(a), float(b), _node_stats(kind, a, b))
        next_id += 2
        work = _checkpointed(_route(work, [(None, target.node_id, target.feature, target.threshold, target.left_id,
                                            target.right_id)], None))
        search([target.left_id, target.right_id])
    return [nodes[i] for i in sorted(nodes)]


def grow_forest(rows: DataFrame, trees: int, max_depth: int, seed: int, feature_fraction: float = 0.5,
                kind: str = "entropy", min_to_split: int = 2) -> dict[int, list[Node]]:
    """Depth-limited trees on Poisson-weighted bootstrap samples, all grown level by level together.

    Each node considers only the features kept by its own seeded mask
    (each feature kept with probability ``feature_fraction``).
    """
    from larkspur.functions.random import poisson_one

    reps = rows.select("id", "features", F.col("label").cast("int").alias("label"),
                       F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    reps = reps.withColumn("_u", uniform(seed, "forest_bag", F.col("tree"), F.col("id")))
    weighted = reps.withColumn("weight", poisson_one(F.col("_u"))).where(F.col("weight") > 0).drop("_u")
    work = _checkpointed(weighted.withColumn("node_id", F.lit(0)))
    totals = work.groupBy("tree").agg(
        F.sum(F.when(F.col("label") == 0, F.col("weight")).otherwise(0)).alias("c0"),
        F.sum(F.when(F.col("label") == 1, F.col("weight")).otherwise(0)).alias("c1"),
    ).collect()
    forest = {t: {0: Node(0, 0, 0.0, 0.0, 0.0)} for t in range(trees)}
    for r in totals:
        forest[r["tree"]][0] = Node(0, 0, float(r["c0"]), float(r["c1"]), _node_stats(kind, r["c0"], r["c1"]))
    frontier = {(t, 0) for t in range(trees)}
    for depth in range(max_depth):
        open_keys = [(t, i) for t, i in frontier if forest[t][i].impurity > 0 and forest[t][i].n >= min_to_split]
        if not open_keys:
            break
        keep = uniform(seed, "forest_mask", F.col("tree"), F.col("node_id"), F.col("feature")) <= F.lit(feature_fraction)
        is_open = F.lit(False)
        for t, i in open_keys:
            is_open = is_open | ((F.col("tree") == t) & (F.col("node_id") == i))
        cands = split_candidates(work.where(is_open), ["tree", "node_id"], weight="weight", feature_filter=keep)
        splits = []
        frontier = set()
        for r in best_splits(cands, ["tree", "node_id"], kind).collect():
            t, i = r["tree"], r["node_id"]
            node = forest[t][i]
            node.feature, node.threshold = int(r["feature"]), float(r["threshold"])
            node.left_id, node.right_id = 2 * i + 1, 2 * i + 2
            for cid, a, b in ((node.left_id, r["left_0"], r["left_1"]), (node.right_id, r["right_0"], r["right_1"])):
                forest[t][cid] = Node(cid, depth + 1, float(a), float(b), _node_stats(kind, a, b))
                frontier.add((t, cid))
            splits.append((t, i, node.feature, node.threshold, node.left_id, node.right_id))
        if not splits:
            break
        work = _checkpointed(_route(work, splits, "tree"))
    return {t: [nodes[i] for i in sorted(nodes)] for t, nodes in forest.items()}


def tree_predict(features: Column, nodes: list[Node]) -> Column:
    """Nested conditions from the root: left when value <= threshold; leaves predict their majority."""
    by_id = {n.node_id: n for n in nodes}

    def build(node_id: int) -> Column:
        n = by_id[node_id]
        if n.left_id is None:
            return F.lit(n.prediction)
        return F.when(features[n.feature] <= F.lit(n.threshold), build(n.left_id)).otherwise(build(n.right_id))

    return build(0)


def node_rows(nodes: list[Node]) -> list[tuple]:
    return [
        (n.node_id, n.depth, n.feature, n.threshold, n.left_id, n.right_id, int(round(n.n)), n.impurity, n.prediction)
        for n in nodes
    ]


NODE_SCHEMA = ("node_id int, depth int, feature int, threshold double, left_id int, right_id int, n bigint, "
               "impurity double, prediction int")
