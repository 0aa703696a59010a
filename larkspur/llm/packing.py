"""Packing token sequences into training windows with the sum-of-squares rule.

Each input partition is packed on its own, in one pass and in table order.  A
document longer than a window fills whole windows first; its rest goes to the
fill level for which the sum of squared counts of partly filled windows becomes
smallest, which keeps a mix of gaps open that later documents can close.
"""

from __future__ import annotations

import os
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.tables import read_table

WINDOW = 2_048
_SIGNS = string.punctuation
_FIELDS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


#: Letters whose lower case depends on their neighbours or on the version of Unicode, or isn't a single letter; and control tokens.
_CASED_OTHERWISE = re.compile(r"[\u0130\u0250-\U0010ffff]|<\|")


class WordTokenizer:
    """Ids of whole texts from a tokenizer whose tokens span neither white space nor the end of a word.

    The tokenizer has to ignore case: texts are put in lower case first.  Words repeat a lot, so each is encoded once and remembered; the memory is
    emptied at ``limit`` words, and very long words aren't kept.
    """

    def __init__(self, path: str, limit: int = 300_000):
        from tokenizers import Tokenizer

        # Tasks already fill the cores; threads of the tokenizer would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder, self.known, self.limit = Tokenizer.from_file(path), {}, limit
        suffix = getattr(self.encoder.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.encoder.get_vocab_size(), bool)
        if suffix:
            self.closes[[i for token, i in self.encoder.get_vocab().items() if token.endswith(suffix)]] = True

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        for at in range(0, len(letters), 2_000):
            part = letters[at : at + 2_000]
            # One call for many words, cut after the tokens that end a word.
            ids = np.array(self.encoder.encode_batch_fast(["\n".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = [0, *(4 * np.flatnonzero(self.closes[ids]) + 4).tolist()]
            if len(ends) != len(part) + 1:
                self._encode_singly(part)
                continue
            self.known.update(zip(part, map(ids.tobytes().__getitem__, map(slice, ends, ends[1:])), strict=False))
        self._encode_singly([w for w in words if not w.isalpha()])

    def _encode_singly(self, words: list[str]) -> None:
        # What the tokenizer returns for a word takes far more memory than its ids.
        for at in range(0, len(words), 2_000):
            part = words[at : at + 2_000]
            found = self.encoder.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (np.array(e.ids, "<u4").tobytes() for e in found), strict=True))

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text, followed by ``end``."""
        # Only blanks that every Unicode version counts as white space; the tokenizer splits the rest.
        texts = [t if _CASED_OTHERWISE.search(t) else t.lower() for t in texts]
        words = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        new = [w for w in set().union(*words) if w not in known]
        # Signs after a word are a unit of their own, unless the word ends in a mark in lower case.
        stems = {w: stem for w in new if w[-1:] in _SIGNS and "|>" not in w and (stem := w.rstrip(_SIGNS))[-1:].lower().isalpha()}
        units = {*stems.values(), *(w[len(stem) :] for w, stem in stems.items()), *(w for w in new if w not in stems)}
        self._learn([u for u in units if u not in known])
        for w, stem in stems.items():
            known[w] = known[stem] + known[w[len(stem) :]]
        last = np.array([end], "<u4").tobytes()
        out = [np.frombuffer(b"".join([*map(known.__getitem__, w), last]), "<u4") for w in words]
        for w in [w for words in (new, units) for w in words if len(w) > 64]:
            known.pop(w, None)
        return out


class SquaresPacker:
    """Open windows by fill level, and the rule that picks a level for a piece."""

    def __init__(self, window: int):
        self.window = window
        self.count = np.zeros(window + 1, np.int64)
        self.open = [[] for _ in range(window + 1)]

    def place(self, piece: tuple, size: int):
        """Put a piece of 0 < size < window somewhere; the window's pieces if that fills it."""
        count, window = self.count, self.window
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 * (count[h + size] - count[h]) + 2; full windows aren't counted.
        after = count[size:].copy()
        after[-1] = 0
        change = 2 * (after - count[: window + 1 - size]) + 2
        change[-1] = 1 - 2 * count[window - size]
        change[0] = 2 * count[size] + 1  # a new window
        change[1:][count[1 : window + 1 - size] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())  # among equals, the fullest
        pieces = self.open[level].pop() if level else []
        if level:
            count[level] -= 1
        pieces.append(piece)
        if level + size == window:
            return pieces
        self.open[level + size].append(pieces)
        count[level + size] += 1
        return None

    def rest(self):
        """The pieces of all windows still open, fullest windows first."""
        for level in range(self.window - 1, 0, -1):
            for pieces in self.open[level]:
                yield from pieces


def _pack(path: str, window: int, end: int):
    def run(batches):
        tokenizer, packer = WordTokenizer(path), SquaresPacker(window)
        sequence, rows = TaskContext.get().partitionId() << 33, []

        def close(pieces):
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush():
            columns = [pa.array(values, pa.int64()) for values in zip(*rows, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _FIELDS.split(", ")])

        for batch in batches:
            # Only about 2 MB of text at a time leave Arrow's memory.
            steps = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // 2_000_000
            cuts = [0, *(np.flatnonzero(np.diff(steps)) + 1).tolist(), len(steps)]
            for at, upto in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(at, upto - at)
                docs, texts = part["doc_id"].to_pylist(), part["text"].to_pylist()
                for doc, ids in zip(docs, tokenizer.encode(texts, end), strict=True):
                    whole = len(ids) // window * window
                    for start in range(0, whole, window):
                        close([(doc, start, ids[start : start + window], len(ids))])
                    if whole < len(ids):
                        full = packer.place((doc, whole, ids[whole:].copy(), len(ids)), len(ids) - whole)
                        if full:
                            close(full)
                if rows:
                    yield flush()
        # Documents in windows that never filled are cut to fill them; the tail goes to powers of two.
        left = list(packer.rest())
        total = sum(len(ids) for _, _, ids, _ in left)
        room, pieces, at = 0, [], 0
        while left and total:
            if not room:
                room = size = min(window, 1 << (total.bit_length() - 1)) if total < window else window
            doc, start, ids, whole = left[at]
            taken = ids[:room]
            pieces.append((doc, start, taken, whole))
            room, total = room - len(taken), total - len(taken)
            if len(taken) < len(ids):
                left[at] = (doc, start + len(taken), ids[len(taken) :], whole)
            else:
                at += 1
            if not room:
                close(pieces)
                pieces = []
        if rows:
            yield flush()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each token of each document goes: one row per piece.

    ``tokenizer`` is a tokenizers JSON file that every executor can read and whose
    tokens span neither white space nor the end of a word; ``end`` is the id that closes a document, so a
    null or empty text is that id alone.  Pieces have ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` of the ids as little-endian
    32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset``.  Sequences hold
    ``window`` ids, but for the last few of a partition, whose lengths are powers of
    two, so nothing is padded.  Rows that repeat an id are packed as documents of
    their own.  ``docs`` should come from a stored table, whose partitions are the
    same whenever a lost task runs again.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return source.mapInArrow(_pack(tokenizer, window, end), _FIELDS)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into windows of 2,048 ids; ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), path)
