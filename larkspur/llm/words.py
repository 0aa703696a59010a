"""Words of UTF-8 texts as 64-bit hashes, computed for whole batches with NumPy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 19


class Alphabet:
    """Which bytes belong to words, with A-Z folded to a-z."""

    def __init__(self, separators):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.gap = bytes([min(separators)])
        folded = np.arange(256)
        folded[65:91] += 32
        self.value = mix(folded.astype(np.uint64) + np.uint64(1))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Words end at ASCII white space only.
SPACED = Alphabet([0x20, *range(0x09, 0x0E)])
#: Words are letters, digits and everything outside ASCII.
ALNUM = Alphabet([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


_known_powers: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of the base and of its inverse modulo 2**64; only the longest tables are kept."""
    if not _known_powers or len(_known_powers[0]) < size:
        _known_powers.clear()
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _known_powers.append(np.cumprod(table, out=table))
    return _known_powers


def _hash_buffer(data: bytes, alphabet: Alphabet, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets of the words of one buffer; a row of hashes for whole words and one for each prefix length."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = alphabet.inside[raw]
    turns = np.diff(inside)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    size = 1 << max(20, int(len(raw)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(alphabet.value[raw] * up[: len(raw)], out=total[1:])
    hashes = np.zeros((1 + len(prefixes), len(starts)), np.uint64)
    hashes[0] = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for row, length in zip(hashes[1:], prefixes, strict=True):
        longer = np.flatnonzero(ends - starts > length)
        begin = starts[longer]
        row[longer] = mix((total[begin + length] - total[begin]) * down[begin] + np.uint64(length))
    return starts, hashes


def _pieces(text: bytes, alphabet: Alphabet):
    """Cut a very long text at separators, so that buffers stay small."""
    at = 0
    while len(text) - at > 2 * _CHUNK:
        end = at + _CHUNK
        while True:
            gaps = np.flatnonzero(~alphabet.inside[np.frombuffer(text, np.uint8, min(_CHUNK, len(text) - end), end)])
            end += int(gaps[0]) if len(gaps) else min(_CHUNK, len(text) - end)
            if len(gaps) or end >= len(text):
                break
        yield text[at:end]
        at = end
    yield text[at:]


def slices(texts: list, size: int):
    """Consecutive ranges of a batch with about ``size`` bytes each."""
    at = 0
    while at < len(texts):
        upto, held = at, 0
        while upto < len(texts) and held < size:
            held += len(texts[upto])
            upto += 1
        yield at, upto
        at = upto


def word_hashes(texts: list[bytes], alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words in them."""
    hashes, offsets = stem_hashes(texts, alphabet, ())
    return hashes[0], offsets


def stem_hashes(texts: list[bytes], alphabet: Alphabet, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, with a further row of hashes for each prefix length in bytes.

    A prefix hashes like the word it spells, and to 0 where the word isn't longer.
    """
    hashes, counts, held, size = [], np.zeros(len(texts) + 1, np.int64), [], 0

    def flush():
        if held:
            lengths = np.array([len(texts[i]) + 1 for i in held])
            starts, found = _hash_buffer(alphabet.gap.join([texts[i] for i in held]), alphabet, prefixes)
            counts[np.array(held) + 1] = np.bincount(np.searchsorted(np.cumsum(lengths), starts, "right"), minlength=len(held))
            hashes.append(found)
            held.clear()

    for i, text in enumerate(texts):
        if len(text) > 2 * _CHUNK:
            flush()
            size = 0
            for piece in _pieces(text, alphabet):
                found = _hash_buffer(piece, alphabet, prefixes)[1]
                counts[i + 1] += found.shape[1]
                hashes.append(found)
            continue
        held.append(i)
        size += len(text)
        if size > _CHUNK:
            flush()
            size = 0
    flush()
    return (np.concatenate(hashes, axis=1) if hashes else np.zeros((1 + len(prefixes), 0), np.uint64)), np.cumsum(counts)
