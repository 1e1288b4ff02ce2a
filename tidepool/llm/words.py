"""Words and word shingles of whole text columns, hashed with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A column of texts is handled as one byte
buffer, so the cost per word is a few array operations and no Python object.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
PIECE_BYTES = 1 << 20  # bytes hashed at once; bounds the temporary arrays

_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, and 3 modulo 8


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SPACES)] = False
_LETTERS = np.zeros(256, dtype=bool)  # letters and digits of ASCII, and all characters beyond it
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """The words of a column: text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, *, fold_case: bool = False, letters_only: bool = False) -> Words:
    """Find and hash the words of every text; null texts have none.

    ``fold_case`` treats A-Z as a-z; ``letters_only`` also parts words at ASCII
    punctuation.
    """
    data, offsets = text_bytes(texts)
    inside = (_LETTERS if letters_only else _IN_WORD)[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] |= inside[begins]
    closes = offsets[1:][offsets[1:] > 0] - 1
    last[closes] |= inside[closes]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(
        _hash_spans(data, starts, ends, _FOLDED if fold_case else _CODES),
        starts,
        ends,
        np.searchsorted(starts, offsets),
        data,
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span, from running sums over pieces of the buffer."""
    out = np.zeros(len(starts), dtype=np.uint64)
    power = _powers(int(_BASE), min(len(data), PIECE_BYTES) + 1)
    inverse = _powers(pow(int(_BASE), -1, 1 << 64), min(len(data), PIECE_BYTES) + 1)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
        piece = codes[data[low : ends[j - 1]]]
        if len(piece) > len(power):  # one word longer than a piece
            power = _powers(int(_BASE), len(piece) + 1)
            inverse = _powers(pow(int(_BASE), -1, 1 << 64), len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * power[: len(piece)], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out = out * _BASE + hashes[j : j + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct, sorted shingle hashes, with A-Z as a-z.

    A text with fewer than ``size`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    words = words_of(texts, fold_case=True)
    runs = runs_of(words.hashes, size)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            out.append(runs_of(words.hashes[a:b], int(b - a)) if b > a else runs[:0])
    return out


def slices(texts: pa.Array, most_bytes: int = 1 << 20):
    """Split a column into (first row, part) with about ``most_bytes`` of text each.

    Work on a part takes up to 30 times its size, in every Python worker at once.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < len(texts):
        before = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield i, texts.slice(i, j - i)
        i = j
