"""Vector operators against brute force, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm.topk_search import top_k
from larkspur.llm.vector_dedup import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, links string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x[100:180] = x[0] + rng.normal(size=(80, 16)) * 0.25  # near copies
    x[180:200] = x[1]
    rows = [(i, v.astype(np.float32).tolist(), i % 2 if i < 100 else 0, "mine", None) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] + [1.0] * 15]
    return rows + [(300 + i, v, 0, None, None) for i, v in enumerate(odd)] + [(400, rows[0][1], None, None, None)]


def test_links_match_all_pairs(spark, vectors):
    good = {r[0]: np.array(r[1], float) for r in vectors if r[0] < 300}
    label = {r[0]: r[2] for r in vectors}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    root = {r[0]: r[0] for r in vectors}
    for _ in range(len(unit)):
        new = {i: min([root[i], *(root[j] for j in links.get(i, []))]) for i in root}
        if new == root:
            break
        root = new
    for cell_rows in (4_000, 40):  # one cell a label, and many cells in blocks
        got = link_vectors(spark.createDataFrame(vectors, SCHEMA), cell_rows=cell_rows).collect()
        assert len(got) == len(vectors)
        for r in got:
            assert (r.n_links, r.component_id, r.kept) == (len(links.get(r.vec_id, [])), root[r.vec_id], root[r.vec_id] == r.vec_id)


def test_top_k_matches_full_sort(spark, vectors):
    whole = {r[0]: np.floor(64 * np.array(r[1], float)).astype(int) for r in vectors if r[0] < 300 or r[0] == 400}
    whole[302] = np.zeros(16, int)
    got = top_k(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 20 == 0, k=7, query_block=8, row_block=64, bins=16).collect()
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:7]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_top_k_holds_scores_beyond_64_bits(spark):
    vectors = {0: [1.0, 0.5], 1: [0.5, 2.0], 2: [-1.0, 0.25], 3: [1e30, 0.0], 4: [-1e30, 0.0], 5: [2.0, 1.0], 6: [0.25, -3.0]}
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = top_k(table, F.col("vec_id").isin(0, 3), k=4).orderBy("query_id", "rank").collect()
    wanted = []
    for q in (0, 3):
        scores = {i: max(-(2**63) + 1, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v, strict=True)))) for i, v in whole.items() if i != q}
        wanted += [(q, rank, i, s) for rank, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:4], 1)]
    assert [tuple(r) for r in got] == wanted
