"""Merkle manifests against a tree built in plain Python; all rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from larkspur.llm.manifest import leaf_hash, merkle_manifest

SCHEMA = "id long, lang string, text string, leaf string, grp string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and the siblings of each leaf level by level."""
    proofs, place, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, p in enumerate(place):
            first = p // fanout * fanout
            proofs[i].append("".join(level[first:p]) + "".join(level[p + 1 : first + fanout]))
            place[i] = p // fanout
        level = [sha("".join(level[i : i + fanout])) for i in range(0, len(level), fanout)]
    return level[0], proofs


def expected(rows, fanout):
    groups = {}
    for i, lang, text, *_ in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names]
    root, tops = tree([t[0] for t in trees], fanout)
    return [
        (i if known else None, leaf, sub, root, sha("".join(p + top)))
        for g, (sub, proofs), top in zip(names, trees, tops, strict=True)
        for (known, i, leaf), p in zip(sorted(groups[g]), proofs, strict=True)
    ]


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7 % 501, "en" if i % 3 else "fr", f"Text é {i}", "x", "y") for i in range(501)]
    made += [(900 + i, f"l{i}", None, None, None) for i in range(20)]
    return [*made, made[0], made[0], (None, "en", "no id", "x", "y"), (3000, None, "", "x", "y"), (3001, "", "a" * 300_000, "x", "y")]


@pytest.mark.parametrize(("fanout", "height"), [(2, 1), (3, 2), (8, 1), (8, 4)])
def test_manifest_equals_a_plain_tree(spark, rows, fanout, height):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = merkle_manifest(docs, "id", "lang", leaf_hash(F.col("id"), F.col("text")), fanout=fanout, height=height).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(expected(rows, fanout), key=key)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_lead_to_another_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = merkle_manifest(docs, "id", "lang", leaf_hash(F.col("id"), F.col("text")), leaf_hash(F.col("id"), changed)).collect()
    texts = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.verified == (r.id is None or r.id % 5 != 0 or texts[r.id] is None)


def test_one_row_and_none(spark):
    one = merkle_manifest(spark.createDataFrame([(1, "en", "a", "", "")], SCHEMA), "id", "lang", leaf_hash(F.col("text"))).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == sha("1:a") and one.proof_sha256 == sha("")
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), "id", "lang", leaf_hash(F.col("text"))).count() == 0
