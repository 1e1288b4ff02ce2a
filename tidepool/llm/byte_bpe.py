"""Byte-level BPE encoding and decoding.

Texts are split into words as the vocabulary's pattern does.  Each task
folds its distinct words together as byte arrays: a round merges, in every word,
the neighbouring pair with the lowest rank, until no pair has one.
Decoding puts the tokens' bytes together again.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import slices, text_bytes
from tidepool.session import bound_batches

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 64  # bytes; longer words are merged one by one
MOST_WORDS = 300_000  # encoded words that a task remembers
LETTER, NUMBER, SPACE, OTHER = range(4)
NO_RANK = np.iinfo(np.int64).max


class Merges:
    """Ranks of neighbouring tokens: the rank of the token that both make together."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.keys = np.array([k for k, _ in pairs] + [NO_RANK], dtype=np.int64)
        self.merged = np.array([r for _, r in pairs] + [NO_RANK], dtype=np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], NO_RANK)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        out: list[np.ndarray | None] = [None] * len(words)
        short = []
        for i, word in enumerate(words):
            if word in self.ranks:
                out[i] = np.array([self.ranks[word]])
            elif len(word) > LONG_WORD:
                out[i] = self._encode_long(word)
            else:
                short.append(i)
        if short:
            for i, ids in zip(short, self._fold([words[i] for i in short])):
                out[i] = ids
        return np.concatenate([*out, np.zeros(0, dtype=np.int64)]), np.array([len(ids) for ids in out], dtype=np.int64)

    def _fold(self, words: list[bytes]) -> list[np.ndarray]:
        """One merge in each word and round; words without a ranked pair drop out."""
        out: list = [None] * len(words)
        ids = self.single[np.frombuffer(b"".join(words), dtype=np.uint8)]
        sizes = np.array([len(w) for w in words])
        number = np.arange(len(words))
        starts = np.cumsum(sizes) - sizes
        pair = np.full(len(ids), NO_RANK)  # rank of each token with the next one of its word
        pair[:-1] = self.rank(ids[:-1], ids[1:])
        pair[starts + sizes - 1] = NO_RANK
        while len(number):
            least = np.minimum.reduceat(pair, starts)
            done = least == NO_RANK
            if done.any():
                for i in np.flatnonzero(done):
                    out[number[i]] = ids[starts[i] : starts[i] + sizes[i]].copy()
                left = np.repeat(~done, sizes)
                ids, pair = ids[left], pair[left]
                number, sizes, least = number[~done], sizes[~done], least[~done]
                starts = np.cumsum(sizes) - sizes
                if not len(number):
                    break
            hits = np.flatnonzero(pair == np.repeat(least, sizes))
            word = np.searchsorted(starts, hits, side="right") - 1
            at = hits[np.concatenate(([True], word[1:] != word[:-1]))]  # the first of each word
            ids[at] = least
            last = at + 1 == starts + sizes - 1
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            ids, pair = ids[keep], pair[keep]
            at = at - np.arange(len(at))
            sizes = sizes - 1
            starts = np.cumsum(sizes) - sizes
            pair[at] = np.where(last, NO_RANK, self.rank(ids[at], ids[np.minimum(at + 1, len(ids) - 1)]))
            before = at[at > starts]
            pair[before - 1] = self.rank(ids[before - 1], ids[before])
        return out

    def _encode_long(self, word: bytes) -> np.ndarray:
        """The same merges for one long word, from a heap of its ranked pairs."""
        ids = self.single[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one side has changed since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    new = int(self.rank(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if new != NO_RANK:
                        heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0])


class Splitter:
    """Splits texts into words as ``SPLIT_PATTERN`` does, with array operations.

    Where a word starts depends on the kinds of two neighbouring characters
    only, but for the endings 's, 't, 're, 've, 'm, 'll and 'd.
    """

    def __init__(self):
        codes = np.concatenate((np.arange(0xD800), np.arange(0xE000, 0x110000)))  # all but surrogates
        every = codes.astype("<u4").tobytes().decode("utf-32-le")
        self.kinds = np.full(0x110000, OTHER, dtype=np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for run in regex.finditer(pattern, every):
                self.kinds[codes[run.start() : run.end()]] = kind

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, and where each text's words start and end."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return pa.array([], pa.binary()), np.zeros(len(texts) + 1, dtype=np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        chars = data if len(at) == len(data) else np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        kinds = self.kinds[chars]
        opens = np.zeros(len(chars) + 1, dtype=bool)  # a text starts here, or all end
        opens[np.searchsorted(at, offsets)] = True
        starts = opens.copy()
        starts[1:-1] |= kinds[1:] != kinds[:-1]
        # the last white space before a word is a word of its own, or with a blank the word's first character
        after = 1 + np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~opens[1:-1])
        starts[after - 1] = True
        starts[after[chars[after - 1] == ord(" ")]] = False
        quotes = np.flatnonzero((chars == ord("'")) & starts[:-1])
        for ending in (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"):
            found = quotes[quotes + len(ending) < len(chars)]
            for i, letter in enumerate(ending, 1):
                found = found[(chars[found + i] == letter) & ~opens[found + i]]
            starts[found + 1] = False
            starts[found + 1 + len(ending)] = True
        first = np.append(at, len(data))[starts]
        words = pa.Array.from_buffers(
            pa.binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(data)]
        )
        return words, np.searchsorted(first, offsets)


class WordIds:
    """Encoded words by number, each encoded once until the memory is full."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.splitter = Splitter()
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = self.sizes = np.zeros(0, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids start and end; null texts have none."""
        if len(self.number) > MOST_WORDS:
            self.clear()
        words, ends = self.splitter.split(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.number]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        ids, sizes = self.merges.encode(new)
        self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        numbers = np.array([self.number[word] for word in distinct], dtype=np.int64)
        used = numbers[coded.indices.to_numpy()]
        starts = np.cumsum(self.sizes) - self.sizes
        lengths = self.sizes[used]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.repeat(starts[used] - total[:-1], lengths) + np.arange(total[-1])], total[ends]


def encode_texts(texts: Column, ranks: Mapping[bytes, int]) -> Column:
    """The token ids of a text column; null and empty texts have none."""
    words = WordIds(Merges(ranks))

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        parts = []
        for _, part in slices(column):
            ids, bounds = words.encode(part)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(texts)


def decode_ids(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """The bytes that token ids stand for; null for null."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    content = pa.array(tokens, pa.binary())

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        joined = content.take(column.flatten()).cast(pa.large_binary())
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(column), 0).to_numpy()))
        offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[ends]
        whole = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets), joined.buffers()[2]])
        return pc.if_else(column.is_valid(), whole, None).cast(pa.binary())

    return decode(ids)


def encoded_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """doc_id and ids of every document; repeated rows and null ids get a row each."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", encode_texts(F.coalesce("text", F.lit("")), ranks).alias("ids"))
