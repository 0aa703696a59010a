"""Spelling variants against all one-letter deletions in plain Python; all words are made up for the tests."""

import collections
import random

import pytest

from larkspur.llm.spelling import letter_runs, near_words, spelling_variants


def brute_force(n, ratio=10):
    """Per word: form, root, count, near words, count of the form."""
    shared, near, form = collections.defaultdict(set), collections.defaultdict(set), {}
    for w in n:
        for i in range(len(w)):
            shared[i, w[:i] + w[i + 1 :]].add(w)
    for (_, rest), words in shared.items():
        for w in words:
            near[w] |= words - {w}
            if rest in n:
                near[w].add(rest)
                near[rest].add(w)
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


@pytest.mark.parametrize("part_words", [100_000, 3])
@pytest.mark.parametrize(("letters", "shortest", "longest", "draws"), [("ab", 1, 7, 200), ("abcdé日", 3, 9, 1_500), ("a", 1, 9, 9)])
def test_near_words_match_brute_force(spark, letters, shortest, longest, draws, part_words):
    rng, n = random.Random(len(letters)), collections.Counter()
    for _ in range(draws):
        n["".join(rng.choices(letters, k=rng.randint(shortest, longest)))] += rng.choice([1, 1, 2, 30, 400])
    got = {r.word: (r.n_near, r.form_n, r.form) for r in near_words(spark.createDataFrame(list(n.items()), "word string, n long"), part_words=part_words).collect()}
    assert got == {w: (k, form_n, form) for w, (form, _, _, k, form_n) in brute_force(n).items() if k}


def test_variants_follow_their_forms(spark):
    n = {"lanterna": 300, "lantern": 30, "lanterm": 3, "lantermx": 2, "lanteron": 3_000, "single": 900, "onceonly": 1, "x" * 5_000: 2, "x" * 5_001: 20}
    rows = [(w, "own") for w, k in n.items() for _ in range(k)] + [(None, None), ("", None)]
    table = spark.createDataFrame(rows, "word string, form string").repartition(4)
    kept = {w: k for w, k in n.items() if len(w) >= 7 and k > 1}
    assert {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()} == brute_force(kept)
    assert spelling_variants(table.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("ÉTÉ d'Or,x_y2Z",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == [["ÉtÉ", "d", "or", "x", "y", "z"], None, []]
