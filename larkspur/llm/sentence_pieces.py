"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file is parsed here and rebuilt as a tokenizers model: its character
map, its blank marker, its pieces with their scores (as unigram scores or as the
order of merges) and its byte pieces.  Pieces don't reach across a blank, so each
word is encoded once, in multithreaded batches, checked against the original
library, and remembered.
"""

from __future__ import annotations

import os
import re
import struct
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.tables import read_table

BLANK = "▁"
#: Words that are encoded in one line.
LINE_WORDS = 200
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _DEFINED, _BYTE = 1, 2, 3, 4, 6
#: What the original library prints for an unknown piece.
_UNKNOWN_TEXT = " ⁇ "
_RESULT = "doc_id long, ids array<int>, n_ids long, restored boolean"


def _wire(data: bytes):
    """Field numbers and values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7)
        size = varint() if size is None else size
        value = data[at : at + size]
        at += size
        yield tag >> 3, struct.unpack("<f", value)[0] if tag & 7 == 5 else value


class PieceModel:
    """A SentencePiece model: encodes texts to ids and back, with a memory of ``limit`` words."""

    def __init__(self, path: str, limit: int = 200_000, verify: bool = True):
        with open(path, "rb") as f:
            data = f.read()
        self.pieces, kind, normal = [], {}, {}
        for field, value in _wire(data):
            if field == 1:
                piece = dict(_wire(value))
                self.pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, _NORMAL)))
            elif field == 2:
                kind = dict(_wire(value))
            elif field == 3:
                normal = dict(_wire(value))
        self.prefixed, self.squeezed = bool(normal.get(3, 1)), bool(normal.get(4, 1))
        self.kind = kind.get(3, _UNIGRAM)
        self.encoder = self._build(normal.get(2, b""))
        self.limit, self.known = limit, {}
        self.judge = None
        if verify:
            import sentencepiece

            self.judge = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.by_word = (
            self.prefixed and not self.squeezed and not normal.get(2)
            and not any(t == _DEFINED or BLANK in p.lstrip(BLANK) for p, _, t in self.pieces)
        )
        self.opens = [p.startswith(BLANK) for p, _, _ in self.pieces]
        raw = {_BYTE: lambda p: bytes([int(p[3:5], 16)]), _CONTROL: lambda p: b"", _UNKNOWN: lambda p: _UNKNOWN_TEXT.encode()}
        self.bytes = [raw.get(t, lambda p: p.replace(BLANK, " ").encode())(p) for p, _, t in self.pieces]

    def _build(self, charsmap: bytes):
        from tokenizers import Regex, Tokenizer, models, normalizers

        ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        falls_back = any(t == _BYTE for _, _, t in self.pieces)
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == _UNKNOWN), 0)
        if self.kind == _UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, falls_back)
        elif self.kind == _BPE:
            merges = [
                (-score, at, piece[:at], piece[at:])
                for piece, score, t in self.pieces if t == _NORMAL
                for at in range(1, len(piece)) if piece[:at] in ids and piece[at:] in ids
            ]
            merges.sort(key=lambda m: m[:2])
            model = models.BPE(ids, [m[2:] for m in merges], unk_token=self.pieces[unknown][0], byte_fallback=falls_back, fuse_unk=True)
        else:
            raise ValueError("only unigram and BPE models are supported")
        encoder, steps = Tokenizer(model), []
        if charsmap:
            steps.append(normalizers.Precompiled(charsmap))
        if self.squeezed:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps.append(normalizers.Replace(" ", BLANK))
        if self.squeezed:  # markers in the text itself are stripped at its end only
            steps.append(normalizers.Replace(Regex(BLANK + "+$"), ""))
        if self.prefixed:  # after stripping, so that the marker of the first word stays
            steps.append(normalizers.Prepend(BLANK))
        encoder.normalizer = normalizers.Sequence(steps)
        return encoder

    def _learn(self, units: list[str]) -> None:
        """Encode new units and compare them with the original library, which must agree."""
        for at in range(0, len(units), 5_000):
            part = units[at : at + 5_000]
            found = self._found(part)
            if self.judge:
                self._compare(part, found)
            data = np.fromiter(chain.from_iterable(found), "<i4").tobytes()
            ends = [0, *accumulate(4 * len(ids) for ids in found)]
            self.known.update(zip(part, map(data.__getitem__, map(slice, ends, ends[1:])), strict=True))

    def _found(self, units: list[str]) -> list[list[int]]:
        """Ids of each unit; words go to the encoder in lines, as a call for each takes three times as long."""
        found: list = [None] * len(units)
        words = [i for i, u in enumerate(units) if u and " " not in u] if self.by_word else []
        lines = [words[at : at + LINE_WORDS] for at in range(0, len(words), LINE_WORDS)]
        for line, made in zip(lines, self.encoder.encode_batch_fast([" ".join([units[i] for i in line]) for line in lines], add_special_tokens=False), strict=True):
            ids = made.ids
            starts = [at for at, x in enumerate(ids) if self.opens[x]]
            if len(starts) == len(line) and starts[0] == 0:  # else the model has no piece for a blank by itself
                for i, lo, hi in zip(line, starts, [*starts[1:], len(ids)], strict=True):
                    found[i] = ids[lo:hi]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, made in zip(rest, self.encoder.encode_batch_fast([units[i] for i in rest], add_special_tokens=False), strict=True):
            found[i] = made.ids
        return found

    def _compare(self, units: list[str], found: list[list[int]]) -> None:
        """Fail where the original library has other ids; of equally good pieces its choice is taken."""
        if self.by_word:  # words read the same when joined
            words = [i for i, u in enumerate(units) if " " not in u]
            if self.judge.encode(" ".join([units[i] for i in words])) == [x for i in words for x in found[i]]:
                rest = [i for i, u in enumerate(units) if " " in u]
            else:
                rest = range(len(units))
        else:
            rest = range(len(units))
        for i, told in zip(rest, self.judge.encode([units[i] for i in rest]), strict=True):
            if told != found[i]:
                worth = [sum(self.pieces[x][1] for x in ids) for ids in (told, found[i])]
                if self.kind != _UNIGRAM or abs(worth[0] - worth[1]) > 1e-4:
                    raise ValueError(f"the original library encodes {units[i]!r} as {told}, not {found[i]}")
                found[i] = told

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """32-bit ids of each text; an empty text has none."""
        if self.by_word:
            texts = [t.replace(BLANK, " ") for t in texts]  # the model can't tell them apart
            # The model puts a blank first; a unit goes without its own, which comes back when it is encoded.
            split = [t.split(" ") if "  " not in t and t[:1] != " " and t[-1:] != " " else [u[1:] for u in re.findall(" +[^ ]+| +", " " + t)] for t in texts]
            split = [units if text else [] for units, text in zip(split, texts, strict=True)]
        else:
            split = [[t] if t else [] for t in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        if not self.known:  # a last blank is a unit without a word
            self.known[""] = np.array([t.id for t in self.encoder.model.tokenize(BLANK)], "<i4").tobytes()
        new = [u for u in set().union(*split) if u not in self.known]
        self._learn(new)
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, units)), "<i4") for units in split]
        for unit in new:
            if len(unit) > 64:
                del self.known[unit]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids, without the blank that encoding puts first."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``ids``, ``n_ids`` and ``restored``.

    ``model`` is a SentencePiece model file that every executor can read.
    ``restored`` says whether decoding the ids gives the text back, which fails
    only where the model's normaliser changes characters.  Null and empty texts
    have no ids; null texts count as restored.
    """

    def run(batches):
        coder = PieceModel(model)
        for batch in batches:
            texts, at = ["" if t is None else t for t in batch["text"].to_pylist()], 0
            while at < len(texts):  # about a MB of text at a time
                upto, size = at, 0
                while upto < len(texts) and size < 1_000_000:
                    size += len(texts[upto])
                    upto += 1
                ids = coder.encode(texts[at:upto])
                sizes = np.array([len(x) for x in ids], np.int64)
                flat = pa.array(np.concatenate(ids), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat)
                restored = [coder.decode(x) == t for x, t in zip(ids, texts[at:upto], strict=True)]
                yield pa.record_batch([batch["doc_id"].slice(at, upto - at), lists, pa.array(sizes), pa.array(restored)], ["doc_id", "ids", "n_ids", "restored"])
                at = upto

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, _RESULT)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document; ``tokenizers`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, root, "documents"), path)
