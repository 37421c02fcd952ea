"""A compact trie of contexts and the words that follow them.

A trie lists its contexts by their hashes and, for each of them, the words that
may follow it, in order. A word has one byte for its probability, a context one
for its back-off weight, and monotone Elias-Fano pointers tell where each
context's words start. All parts lie in one block of bytes.
"""

from __future__ import annotations

import json

import numpy as np

# The least probability told apart from zero is ten to the power of minus this.
DEPTH = 12.0


class Pointers:
    """A monotone sequence in Elias-Fano form, read by position.

    Low bits are stored as they are. High bits are a unary bit vector, in which
    the position of the i-th set bit minus i is the i-th high part.
    """

    def __init__(self, low: np.ndarray, words: np.ndarray, ranks: np.ndarray, shift: int):
        self.low, self.words, self.ranks, self.shift = low, words, ranks, shift

    @staticmethod
    def pack(values: np.ndarray) -> dict[str, np.ndarray]:
        values = np.asarray(values, np.uint64)
        top = int(values[-1]) + 1 if len(values) else 1
        shift = min(16, max(0, (top // max(1, len(values))).bit_length() - 1))
        high = (values >> np.uint64(shift)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((int(high[-1]) // 64 + 1 if len(high) else 1) * 64, np.uint8)
        bits[high] = 1
        words = np.packbits(bits.reshape(-1, 8), axis=1, bitorder="little").reshape(-1).view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        low = (values & np.uint64((1 << shift) - 1)).astype(np.uint16)
        return {"low": low, "words": words, "ranks": ranks.astype(np.int64), "shift": np.array([shift], np.int64)}

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, at, "right") - 1
        bits, rest = self.words[word], at - self.ranks[word]
        place = np.zeros(len(at), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = rest >= below
            rest = np.where(skip, rest - below, rest)
            place += skip * width
            bits = np.where(skip, bits >> np.uint64(width), bits)
        return ((word * 64 + place - at) << self.shift) | self.low[at]


def quantise(values: np.ndarray) -> np.ndarray:
    """One byte for each probability. The steps are the same in every trie, and finer for likely words."""
    depth = np.minimum(-np.log10(np.maximum(values, 10 ** -DEPTH)), DEPTH)
    return np.rint(255 * np.sqrt(np.maximum(depth, 0) / DEPTH)).astype(np.uint8)


# The probability that each byte stands for.
PROBABILITIES = (10 ** (-DEPTH * (np.arange(256) / 255) ** 2)).astype(np.float32)


class ContextTrie:
    """What is known of the words after each of some contexts, one or more words long.

    Probabilities are interpolated: a word keeps its count after the context less
    a discount, and what the context loses goes to the next shorter context.
    """

    DISCOUNT = 0.75
    # A word that follows a context less often is left to the shorter context, whatever the amount of text.
    LEAST = 2

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.starts = Pointers(parts["low"], parts["words"], parts["ranks"], int(parts["shift"][0]))

    @classmethod
    def train(cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, whole: bool) -> bytes:
        """Bytes of the trie of distinct ``(context, word)`` pairs, sorted, with their counts.

        A context without any word that is kept stays only if ``whole`` is set.
        """
        first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(contexts) else np.zeros(0, int)
        sizes = np.diff([*first, len(contexts)]) if len(first) else first
        total = np.add.reduceat(counts, first) if len(first) else first
        parent = np.repeat(np.arange(len(first)), sizes)
        kept = counts >= cls.LEAST
        share = np.where(kept, (counts - cls.DISCOUNT) / np.maximum(total, 1)[parent], 0.0)
        backoff = 1 - np.bincount(parent, share, len(first))
        follow = np.bincount(parent, kept, len(first)).astype(np.int64)
        stay = (follow > 0) | whole
        starts = np.concatenate([[0], np.cumsum(follow[stay])])
        total = total[stay]
        return _pack({"contexts": contexts[first][stay], "total": total.astype(np.min_scalar_type(total.max(initial=0))),
                      "ids": words[kept], "prob": quantise(share[kept]), "back": quantise(backoff[stay]), **Pointers.pack(starts)})

    @classmethod
    def read(cls, buffer: bytes) -> "ContextTrie":
        """The trie in a block of bytes, which may be a file mapped into memory: nothing is copied."""
        size = int.from_bytes(buffer[:8], "little")
        return cls({name: np.frombuffer(buffer, kind, length, offset)
                    for name, kind, offset, length in json.loads(bytes(buffer[8:8 + size]))})

    def find(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Positions of ``word`` among the words that follow ``parent``; -1 where absent.

        The search for the first id not below ``word`` stays within the parent's own range.
        """
        ids = self.parts["ids"]
        low, end = self.starts[parent], self.starts[parent + 1]
        high = end.copy()
        unsettled = np.flatnonzero(low < high)
        while len(unsettled):
            middle = (low[unsettled] + high[unsettled]) >> 1
            below = ids[middle] < word[unsettled]
            low[unsettled[below]] = middle[below] + 1
            high[unsettled[~below]] = middle[~below]
            unsettled = unsettled[low[unsettled] < high[unsettled]]
        there = np.flatnonzero(low < end)
        at = np.full(len(parent), -1, np.int64)
        hit = there[ids[low[there]] == word[there]]
        at[hit] = low[hit]
        return at

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair the word's own share, the context's back-off weight, and how often the context occurs."""
        share, backoff = np.zeros(len(contexts), np.float32), np.ones(len(contexts), np.float32)
        total = np.zeros(len(contexts), np.int64)
        known = self.parts["contexts"]
        if len(known):
            parent = np.minimum(np.searchsorted(known, contexts), len(known) - 1)
            met = np.flatnonzero(known[parent] == contexts)
            parent = parent[met]
            backoff[met] = PROBABILITIES[self.parts["back"][parent]]
            total[met] = self.parts["total"][parent]
            at = self.find(parent, words[met])
            hit = at >= 0
            share[met[hit]] = PROBABILITIES[self.parts["prob"][at[hit]]]
        return share, backoff, total


def _pack(arrays: dict[str, np.ndarray]) -> bytes:
    """A header of names, types and offsets, then the arrays, each aligned to 8 bytes."""
    def header(base: int) -> bytes:
        rows, at = [], base
        for name, array in arrays.items():
            rows.append((name, array.dtype.str, at, len(array)))
            at += -(-array.nbytes // 8) * 8
        return json.dumps(rows).encode()

    base = 8
    while (size := 8 + -(-len(header(base)) // 8) * 8) != base:
        base = size
    text = header(base).ljust(base - 8)
    body = b"".join(array.tobytes().ljust(-(-array.nbytes // 8) * 8, b"\0") for array in arrays.values())
    return (base - 8).to_bytes(8, "little") + text + body
