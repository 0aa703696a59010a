"""Spelling variants: words one edit apart, grouped under their most frequent form.

The vocabulary is an acceptor A, one edit a transducer T, and the near words are the
pairs that the composition A·T·A accepts.  Two words one edit apart share all letters
outside the half that holds the edit, so the composition falls into parts that start
where those letters are read; each part is enumerated on its own.  Parts that many
words share are parted again, by more letters.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.llm.words import mix

#: Maximal runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of one part, and about as many of one task.
PART_WORDS = 100_000
TASK_WORDS = 200_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "word string, n_near long, form_n long, form string"
_NO_CELLS = pd.DataFrame({"word": pd.Series(dtype=str), **{c: pd.Series(dtype="int64") for c in ("n", "size", "lo", "hi", "part")}})


def letter_runs(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(LETTERS), 0)


class Acceptor:
    """The acceptor of one part's words, as arrays of states by depth.

    ``letters`` has a row per word, sorted by ``part`` and letters.  Words have
    ``letters.shape[1] - 1`` letters, or one more where ``longer``; a missing last letter is 0.  Both kinds
    have accepted languages of their own (0 for short words, 1 for long ones).  A
    state is known by a hash of what it still accepts, so that equal states are one,
    as in a minimised acceptor.
    """

    def __init__(self, part: np.ndarray, letters: np.ndarray, longer: np.ndarray):
        n, self.depth = letters.shape
        self.rows = [np.flatnonzero(~longer), np.flatnonzero(longer)]
        before = [np.concatenate([[0], np.cumsum(kind)]) for kind in (~longer, longer)]
        new = np.ones(n, bool)
        new[1:] = part[1:] != part[:-1]
        self.first, self.letter, self.parent = [np.flatnonzero(new)], [None], [None]
        node = np.cumsum(new) - 1
        for d in range(self.depth):
            new[1:] |= letters[1:, d] != letters[:-1, d]
            at = np.flatnonzero(new)
            self.first.append(at)
            self.letter.append(letters[at, d].astype(np.int64))
            self.parent.append(node[at])
            node = np.cumsum(new) - 1
        ends = [np.append(at[1:], n) for at in self.first]
        #: Per kind and depth: the first word of each state, and how many it accepts.
        self.start = [[b[at] for at in self.first] for b in before]
        self.count = [[b[end] - b[at] for at, end in zip(self.first, ends, strict=True)] for b in before]
        self.children = [np.searchsorted(p, np.arange(len(at) + 1)) for at, p in zip(self.first, self.parent[1:], strict=False)]
        self.arcs = [None, *((p << 21) | a for p, a in zip(self.parent[1:], self.letter[1:], strict=True))]
        self.state = [self._states(kind, self.depth - 1 + kind) for kind in (0, 1)]

    def _states(self, kind: int, last: int) -> list[np.ndarray]:
        found = [None] * (self.depth + 1)
        found[last] = np.where(self.count[kind][last] > 0, _ODD, np.uint64(0))
        for d in range(last, 0, -1):
            arcs = np.where(self.count[kind][d] > 0, mix(found[d] * _ODD + self.letter[d].astype(np.uint64)), np.uint64(0))
            found[d - 1] = np.add.reduceat(arcs, self.children[d - 1][:-1])
        return found

    def follow(self, x: np.ndarray, dx: int, y: np.ndarray, dy: int, kind: int, banned=None):
        """Read one letter, but not a ``banned`` one, from the states ``x`` of short words and ``y`` of words of a kind."""
        sizes = self.children[dx][x + 1] - self.children[dx][x]
        of = np.repeat(np.arange(len(x)), sizes)
        to = np.repeat(self.children[dx][x] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(of))
        read = self.letter[dx + 1][to]
        fine = self.count[0][dx + 1][to] > 0
        if banned is not None:
            fine &= read != banned[of]
        of, to, read = of[fine], to[fine], read[fine]
        wanted = (y[of] << 21) | read
        met = np.minimum(np.searchsorted(self.arcs[dy + 1], wanted), len(self.arcs[dy + 1]) - 1)
        same = (self.arcs[dy + 1][met] == wanted) & (self.count[kind][dy + 1][met] > 0)
        return to[same], met[same]

    def accept(self, x: np.ndarray, dx: int, y: np.ndarray, dy: int, kind: int):
        """Word pairs of composed states that accept the same rest; and the states that must read on."""
        same = self.state[0][dx][x] == self.state[kind][dy][y]
        sizes = self.count[0][dx][x[same]]
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pairs = tuple(self.rows[k][np.repeat(self.start[k][d][s[same]], sizes) + step] for k, d, s in ((0, dx, x), (kind, dy, y)))
        # Two different single words have nothing in common.
        on = ~same & (self.count[0][dx][x] + self.count[kind][dy][y] > 2)
        return pairs, x[on], y[on]


def composed_pairs(part: np.ndarray, letters: np.ndarray, longer: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all words of a part that differ by one letter, or by one that only the longer word has.

    The arguments are those of :class:`Acceptor`; ``tail`` says that the words end with their part,
    so that a letter may follow the last one.  Every pair is accepted on one way only: the edit
    is where the words first differ.
    """
    a = Acceptor(part, letters, longer)
    found, none = [], np.zeros(0, np.int64)
    replaced, inserted = (none, none), (none, none)
    for d in range(a.depth):
        if d < a.depth - 1:
            # Two different letters after the same beginning.
            child = np.flatnonzero(a.count[0][d + 1] > 0)
            family = a.parent[d + 1][child]
            left = np.searchsorted(family, family, "right") - np.arange(len(child)) - 1
            x = np.repeat(np.arange(len(child)), left)
            y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(left) - left, left)
            more = a.follow(replaced[0], d, replaced[1], d, 0)
            pairs, *replaced = a.accept(np.concatenate([more[0], child[x]]), d + 1, np.concatenate([more[1], child[y]]), d + 1, 0)
            found.append(pairs)
        # A letter that only the longer word has, unlike the next one of the shorter word.
        y = np.flatnonzero(a.count[1][d + 1] > 0)
        x = a.parent[d + 1][y]
        fine = a.count[0][d][x] > 0
        if d == a.depth - 1:
            fine &= tail[a.first[d][x]]
        x, y = x[fine], y[fine]
        both = a.count[0][d + 1][y] > 0
        pairs, *open_states = a.accept(np.concatenate([inserted[0], x[~both]]), d, np.concatenate([inserted[1], y[~both]]), d + 1, 1)
        found.append(pairs)
        if d < a.depth - 1:
            steps = [a.follow(open_states[0], d, open_states[1], d + 1, 1), a.follow(x[both], d, y[both], d + 1, 1, a.letter[d + 1][y[both]])]
            inserted = tuple(np.concatenate(side) for side in zip(*steps, strict=True))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _compose(ratio: int):
    """Near words of all parts of a task: how many each word has, and its much more frequent ones."""

    def run(batches):
        rows = pd.concat([_NO_CELLS, *batches], ignore_index=True)
        rows["longer"] = rows["word"].str.len() > rows["size"]
        # A part without two words, or with longer ones only, accepts no pair.
        rows = rows[rows["part"].duplicated(keep=False) & rows["part"].isin(rows["part"][~rows["longer"]])]
        width = rows["hi"] - rows["lo"]
        for size, cells in rows.groupby(width):
            words, n = cells["word"].tolist(), cells["n"].to_numpy()
            longer = cells["longer"].to_numpy(bool)
            inner = "".join(w[lo : lo + size] if not more else w[lo : lo + size + 1] for w, lo, more in zip(words, cells["lo"], longer, strict=True))
            letters = np.zeros((len(words), size + 1), np.uint32)
            letters[np.arange(size + 1) < (size + longer)[:, None]] = np.frombuffer(inner.encode("utf-32-le", "surrogatepass"), np.uint32)
            order = np.lexsort([*letters.T[::-1], cells["part"]])
            tail = (cells["hi"] == cells["size"]).to_numpy()
            pairs = composed_pairs(cells["part"].to_numpy()[order], letters[order], longer[order], tail[order])
            a, b = (order[np.concatenate(side)] for side in (pairs, pairs[::-1]))
            near = np.bincount(a, minlength=len(words))
            some = np.flatnonzero(near)
            names = np.array(words, object)
            yield pd.DataFrame({"word": names[some], "n_near": near[some], "form_n": None, "form": None})
            much = n[b] >= ratio * n[a]
            a, b = a[much], b[much]
            most = np.zeros(len(words), np.int64)
            np.maximum.at(most, a, n[b])
            best = n[b] == most[a]
            yield pd.DataFrame({"word": names[a[best]], "n_near": 0, "form_n": n[b[best]], "form": names[b[best]]})

    return run


def _cells(words: DataFrame, parts: Column) -> DataFrame:
    """Words by the letters outside a range ``lo`` to ``hi`` of words of ``size`` letters; a longer word has one more inside."""
    cells = words.withColumn("_p", F.explode(parts)).select("word", "n", "_p.*").where("lo < hi")
    more = F.length("word") - F.col("size")
    outside = [F.substring("word", F.lit(1), F.col("lo")), F.substring("word", F.col("hi") + more + 1, F.length("word"))]
    return cells.withColumn("part", F.xxhash64("size", "lo", "hi", *outside))


def _halves(size: Column, lo: Column, hi: Column) -> list[Column]:
    middle = F.floor((lo + hi) / 2).cast("int")
    return [F.struct(size.alias("size"), a.alias("lo"), b.alias("hi")) for a, b in ((lo, middle), (middle, hi))]


def near_words(words: DataFrame, ratio: int = 10, part_words: int = PART_WORDS) -> DataFrame:
    """Per word of a vocabulary that has any near words: ``word``, ``n_near``, ``form_n``, ``form``.

    ``words`` has distinct ``word`` values and their counts ``n``.  Near words differ by one
    inserted, deleted or replaced code point.  ``form`` is the most frequent near word
    (ties: the first in code-point order) if it is at least ``ratio`` times as frequent.
    """
    length, zero = F.length("word"), F.lit(0)
    # A word meets others of its own length, and as the longer one those of a letter less.
    cells = _cells(words, F.array(*_halves(length, zero, length), *_halves(length - 1, zero, length - 1)))
    parted = None
    while True:
        hot = stored(cells.groupBy("part").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") > part_words), "parts")
        whole = hot.isEmpty()
        # Words of one part that differ in a single letter can't be parted further.
        ready = cells if whole else cells.join(hot, "part", "left_anti").unionByName(cells.join(hot, "part", "left_semi").where("hi - lo = 1"))
        parted = ready if parted is None else parted.unionByName(ready)
        if whole:
            break
        wide = cells.join(hot, "part", "left_semi").where("hi - lo > 1").select("word", "n", F.struct("size", "lo", "hi").alias("was"))
        cells = stored(_cells(wide, F.array(*_halves(*(F.col(f"was.{c}") for c in ("size", "lo", "hi"))))), "parts")
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(4 * words.count() / TASK_WORDS))
    found = parted.select("word", "n", "size", "lo", "hi", "part").repartition(tasks, "part").mapInPandas(_compose(ratio), _FOUND)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form"))


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The vocabulary of a table of running words, each with the form it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for words of at
    least ``min_length`` code points and ``min_count`` rows.  ``form`` and ``form_n`` are those of
    :func:`near_words` and null for a word without a more frequent near one; ``root`` is
    where following the forms ends, or the word itself.  ``ratio`` must exceed 1.  Null
    words are left out; an empty table gives no rows.
    """
    long_ones = words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    counted = stored(long_ones.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    near = stored(near_words(counted, ratio), "near")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Every form is at least ``ratio`` times as frequent as the last, and each round doubles the steps taken.
    steps = math.log((counted.agg(F.max("n")).first()[0] or 1) / min_count + 1, ratio)
    for _ in range(math.ceil(math.log2(max(1, steps))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
