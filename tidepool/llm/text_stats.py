"""Statistics of whole texts, computed for a column at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidepool.llm.words import SPACES, Words, mix, runs_of, text_bytes, words_of

SYMBOLS = b"#*$%&|<>"


def _flags(members: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(members)] = True
    return out


_IS = {
    "symbols": _flags(SYMBOLS),
    "spaces": _flags(SPACES),
    "continued": _flags(bytes(range(0x80, 0xC0))),
    "upper": _flags(bytes(range(65, 91))),
    "lower": _flags(bytes(range(97, 123))),
    "digits": _flags(b"0123456789"),
    "marks": _flags(b"!?"),
    "stops": _flags(b".,;:"),
    "brackets": _flags(b"{}[]()=_/\\\"'@~^+-"),
    "newlines": _flags(b"\n"),
    "non_ascii": _flags(bytes(range(0xC0, 0x100))),
}


def count_bytes(data: np.ndarray, offsets: np.ndarray, kind: str) -> np.ndarray:
    """How many bytes of a kind each text has."""
    sums = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_IS[kind][data], out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_words(words: Words, size: int) -> np.ndarray:
    """Words of each text that lie in a ``size``-word run found at least twice in it."""
    runs = runs_of(words.hashes, size)
    out = np.zeros(len(words), dtype=np.int64)
    if not len(runs):
        return out
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), counts)
    whole = np.flatnonzero(owner[: len(runs)] == owner[size - 1 :])
    keys = mix(runs[whole] ^ mix(owner[whole] + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(whole), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes) + 1, dtype=bool)
    for j in range(size):
        covered[whole[again] + j] = True
    sums = np.concatenate(([0], np.cumsum(covered[:-1])))
    return sums[words.bounds[1:]] - sums[words.bounds[:-1]]


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    spaces = SPACES.decode()
    out = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts.to_pylist()):
        if text and "\n" in text:
            lines = [line for line in text.split("\n") if line.strip(spaces)]
            out[i] = len(lines) - len(set(lines))
    return out


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text by name; null and empty texts have zeros."""
    words = words_of(texts)
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    out = {kind: count_bytes(data, offsets, kind) for kind in _IS}
    out["chars"] = sizes - out.pop("continued")
    out["n_words"] = np.diff(words.bounds)
    out["word_chars"] = out["chars"] - out["spaces"]
    out["n_symbols"] = out.pop("symbols")
    out["n_repeat_words"] = repeated_words(words, 3)
    out["n_dup_lines"] = repeated_lines(texts)
    return out
