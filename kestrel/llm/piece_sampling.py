"""Sampled segmentations of texts into SentencePiece pieces, reproducible by row key, and their decoding.

No piece joins two words, so a text's lattice of pieces falls apart into those of
its words. Forward filtering sums the weights of all segmentations up to every
character of the distinct words of a batch. Backward sampling then walks all
occurrences of all words from their ends to their starts at once. The random
number of a step depends only on the row's key and the place in its text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(r" *[^ \n]+|\n| +")
# Above 0, rarer pieces (longer ones, mostly) are drawn less often; 0 draws all segmentations alike.
SHARPNESS = 0.7
ROWS_TOGETHER = 128
# Words of which a Python worker keeps the lattice, chosen over its first batches.
COMMON_WORDS = 60_000
LEARNING_BATCHES = 24
# Edges (cumulative shares, starts, piece ids), and the end and size of every word among them.
Lattice = tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray, np.ndarray]
BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more character each."""
    return (hashes ^ (characters + np.uint64(1))) * BASE ^ (hashes >> np.uint64(29))


class PieceSampler:
    """Samples and decodes piece ids of one SentencePiece model with byte pieces."""

    def __init__(self, path: str, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [b""] * size
        self.bytes = np.zeros(256, np.int64)
        pieces: dict[str, tuple[int, float]] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], self.text[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.text[i] = piece.encode()
                # A merge-based vocabulary ranks its pieces; a piece's weight falls with its rank.
                rank = min(-model.get_score(i), size)
                pieces[piece] = (i, -sharpness * np.log(rank + 10))
        # By length: sorted hashes of all pieces and their beginnings, with ids (-1: a mere beginning) and weights.
        self.tables = []
        for length in range(1, max(map(len, pieces)) + 1):
            begun = sorted({piece[:length] for piece in pieces if len(piece) >= length})
            code = np.array([[ord(c) for c in piece] for piece in begun], np.uint64)
            hashes = np.zeros(len(begun), np.uint64)
            for column in code.T:
                hashes = _extend(hashes, column)
            order = np.argsort(hashes)
            found = [pieces.get(piece, (-1, 0.0)) for piece in begun]
            self.tables.append((hashes[order], np.array([f[0] for f in found])[order], np.array([f[1] for f in found])[order]))
        self.unknown = -sharpness * np.log(size) * 4
        self.common: dict[str, int] = {}
        self.common_lattice: Lattice | None = None
        self.met: Counter = Counter()
        self.batches = 0

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Edges into every character end of the joined words: cumulative shares, starts and piece ids.

        Shares are in steps of 2^-32, with the end's number in the higher bits. A character that no piece holds gets one edge with id -1, for its bytes.
        """
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(sizes) - sizes
        place = np.arange(len(code)) - np.repeat(first, sizes)
        rest = np.repeat(sizes, sizes) - place
        starts, ends, ids, weights = [], [], [], []
        single = np.zeros(len(code), bool)
        at, hashes = np.arange(len(code)), np.zeros(len(code), np.uint64)
        for length, (known, piece, weight) in enumerate(self.tables, 1):
            # Only places where a piece has begun go on to the next length.
            hashes = _extend(hashes, code[at + length - 1])
            found = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[found] == hashes
            at, hashes, found = at[hit], hashes[hit], found[hit]
            whole = piece[found] >= 0
            if length == 1:
                single[at[whole]] = True
            starts.append(at[whole]), ends.append(at[whole] + length)
            ids.append(piece[found[whole]]), weights.append(weight[found[whole]])
            longer = rest[at] > length
            at, hashes = at[longer], hashes[longer]
        alone = np.flatnonzero(~single)
        starts.append(alone), ends.append(alone + 1), ids.append(np.full(len(alone), -1))
        weights.append(np.full(len(alone), self.unknown))
        start, end, piece, weight = map(np.concatenate, (starts, ends, ids, weights))

        # Forward filtering, one character place after the other in all words at once. The sum up to a
        # character lies at its end; where the next word starts, a sum of its own begins.
        total = np.full(len(code) + 1, -np.inf)
        order = np.lexsort((start, place[start] + (end - start)))
        start, end, piece, weight = start[order], end[order], piece[order], weight[order]
        reach = place[start] + (end - start)
        cuts = np.flatnonzero(np.diff(reach)) + 1
        value = np.empty(len(start))
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(start)]):
            s, e = start[low:high], end[low:high]
            step = weight[low:high] + np.where(place[s] > 0, total[s], 0.0)
            value[low:high] = step
            by_end = np.argsort(e, kind="stable")
            e, step = e[by_end], step[by_end]
            heads = np.flatnonzero(np.concatenate([[True], e[1:] != e[:-1]])) if len(e) else np.zeros(0, int)
            top = np.maximum.reduceat(step, heads)
            spread = np.exp(step - np.repeat(top, np.diff([*heads, len(e)])))
            total[e[heads]] = top + np.log(np.add.reduceat(spread, heads))
        by_end = np.argsort(end, kind="stable")
        start, end, piece = start[by_end], end[by_end], piece[by_end]
        share = np.exp(value[by_end] - total[end])
        # Running sums within each end, in whole steps of 2^-32, so that they don't depend on the other words.
        first = np.searchsorted(end, end)
        rank = np.arange(len(end)) - first
        running = share.copy()
        for place_in_end in range(1, int(rank.max(initial=0)) + 1):
            at = np.flatnonzero(rank == place_in_end)
            running[at] += running[at - 1]
        upper = np.minimum((running * 2.0 ** 32).astype(np.int64), 1 << 32)
        upper[np.flatnonzero(np.concatenate([end[1:] != end[:-1], [True]]))] = 1 << 32
        return (end << 32) + upper, start.astype(np.int32), piece.astype(np.int32)

    def _draw(self, lattice: Lattice, words: np.ndarray, place: np.ndarray, seed: np.ndarray, chosen: np.ndarray) -> None:
        """Sample all occurrences of ``words`` from end to start, writing piece ids to ``chosen`` at their places."""
        (shares, starts, pieces), ends, sizes = lattice
        # Occurrences of one word together: their lattices are then read from the cache.
        order = np.argsort(words, kind="stable")
        words = words[order]
        at, size = ends[words], sizes[words]
        stop = at - size
        shift = place[order] - stop
        seed = seed[order] - stop.astype(np.uint64) * BASE
        while len(at):
            draw = (_mix(seed + at.astype(np.uint64) * BASE) >> np.uint64(32)).astype(np.int64)
            edge = np.searchsorted(shares, (at << 32) + draw, "right")
            at = starts[edge].astype(np.int64)
            chosen[at + shift] = pieces[edge] + 2
            go = np.flatnonzero(at > stop)
            at, stop, shift, seed = at[go], stop[go], shift[go], seed[go]

    def _words(self, words: list[str]) -> Lattice:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return self._lattice(words), np.cumsum(sizes), sizes

    def _learn_common(self, words: set[str]) -> None:
        """Over the first batches, note words met more than once; then keep their lattice for good."""
        self.met.update(words)
        self.batches += 1
        if self.batches == LEARNING_BATCHES:
            common = [word for word, n in self.met.most_common(COMMON_WORDS) if n > 1 and len(word) < 64]
            self.common = {word: i for i, word in enumerate(common)}
            self.common_lattice = self._words(common) if common else None
            self.met.clear()

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of every text, drawn with the random numbers of its key (unsigned 64 bits)."""
        lists = [WORD.findall(text) for text in texts]
        words = [word for found in lists for word in found]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.cumsum(lengths) - lengths
        chosen = np.zeros(int(lengths.sum()), np.int32)
        if words:
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            place = np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(texts)), [len(found) for found in lists])
            seed = _mix(keys)[row] + (place - first[row]).astype(np.uint64) * BASE
            known = np.fromiter(map(self.common.get, words, repeat(-1)), np.int64, len(words))
            rare, common = np.flatnonzero(known < 0), np.flatnonzero(known >= 0)
            if len(common):
                self._draw(self.common_lattice, known[common], place[common], seed[common], chosen)
            if len(rare):
                number: dict[str, int] = {}
                for i in rare.tolist():
                    known[i] = number.setdefault(words[i], len(number))
                self._draw(self._words(list(number)), known[rare], place[rare], seed[rare], chosen)
                if self.batches < LEARNING_BATCHES:
                    self._learn_common(set(number))
        result = []
        for text, low, size in zip(texts, first, lengths):
            marks = chosen[low:low + size]
            used = np.flatnonzero(marks)
            ids = marks[used] - 2
            unknown = ids < 0
            if unknown.any():
                # Characters that no piece holds, as their bytes.
                raw = [text[i].encode("utf-8", "surrogatepass") for i in used[unknown].tolist()]
                sizes = np.ones(len(ids), np.int64)
                sizes[unknown] = [len(character) for character in raw]
                ids, unknown = np.repeat(ids, sizes), np.repeat(unknown, sizes)
                ids[unknown] = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
            result.append(ids)
        return result

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, exactly."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def _sampler(path: str) -> PieceSampler:
    """One sampler per Python worker, which keeps its common words from task to task."""
    return PieceSampler(path)


def sample_pieces(docs: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives back the text.

    Returns ``doc_id, n_pieces, ids_crc32, lossless`` and, with ``with_ids``, the
    ids themselves. Equal ids and texts give equal segmentations in any run and
    on any cluster; a null id seeds like zero. Null and empty texts have no
    pieces, repeated rows are repeated, an empty table gives an empty one, and
    other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model_path)
        for batch in batches:
            for start in range(0, len(batch), ROWS_TOGETHER):
                part = batch.slice(start, ROWS_TOGETHER)
                texts = part.column("text").fill_null("").to_pylist()
                keys = part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                found = sampler.sample(texts, keys)
                columns = [part.column("doc_id"), pa.array(map(len, found), pa.int64()),
                           pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in found], pa.int64()),
                           pa.array([sampler.decode(ids) == text for ids, text in zip(found, texts)])]
                if with_ids:
                    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_pieces long, ids_crc32 long, lossless boolean" + (", ids array<int>" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(encode, schema)
