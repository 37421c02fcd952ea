"""Packing token sequences of documents into as few fixed-size training sequences as possible.

Only the number of pieces of each length matters for packing, and a piece has at
most ``capacity`` tokens. So the packing is planned on a histogram of at most
``capacity`` entries, whatever the size of the corpus, and the plan says for every
length which ranges of its pieces go where. Spark numbers the pieces of a length
and looks their places up.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

CAPACITY = 4096
END_ID = 1
# Words whose ids a Python worker keeps; beyond that, those not met lately go.
KEPT_WORDS = 1_200_000
# Pieces of one length that are numbered by one task, on average.
NUMBERED_TOGETHER = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of texts, encoded word by word.

    The vocabulary's pre-tokenizer drops white space and never joins across it,
    so a text's ids are those of its space-separated words in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit values."""
        words = (text or "").replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + 2 * len(new) > KEPT_WORDS // 2:
                self.older, self.known, new = self.known, {}, set(words)
            again = {word for word in new if word in self.older}
            self.known.update(zip(again, map(self.older.__getitem__, again)))
            self._learn(new - again)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        """Encode words not yet known, by their lower-case form without a closing full stop or comma.

        The vocabulary ignores case, and punctuation after a letter is always a token of its own. A letter
        whose lower-case form ends in a combining mark does not count, since marks join punctuation.
        """
        parts = {}
        for word in words:
            core, tail = word.lower() if word.isascii() else word, ""
            if core[-1:] in (".", ",") and core[-2:-1].lower().isalpha():
                core, tail = core[:-1], core[-1]
            parts[word] = (core, tail)
        wanted = {part for pair in parts.values() for part in pair}.difference(self.known)
        letters = [core for core in wanted if core.isalpha()]
        for i in range(0, len(letters), 500):
            self._encode_letters(letters[i:i + 500])
        self._encode_each([core for core in wanted if core not in self.known])
        for word, (core, tail) in parts.items():
            self.known[word] = self.known[core] + self.known[tail]

    def _encode_letters(self, words: list[str]) -> None:
        """Words of letters only, encoded as one text; each ends with the only token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
        if len(cuts) == len(words) + 1:
            data = ids.tobytes()
            self.known.update(zip(words, (data[i:j] for i, j in zip(cuts, cuts[1:]))))

    def _encode_each(self, words: list[str]) -> None:
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """One encoder per Python worker, which keeps its words from task to task."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``capacity`` tokens."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py()) + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, number, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(cut, PIECES)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packings of pieces given as counts per length: ``(sequences, [(length, pieces in each), ...])``.

    Dominance reduction comes first. From the longest piece down, it fixes the
    sets that an optimal packing may always contain, because whatever else could
    share the piece's sequence can be exchanged for them. What is left is packed
    best fit, longest first, many equal sequences at a time.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    fixed = _fix_dominating(left, capacity)
    return fixed + _best_fit(left, capacity)


def _fix_dominating(left: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fix dominating sets, taking their pieces out of ``left``."""
    plan = []
    lengths = sorted(left)

    def take(*items: int) -> None:
        need = {x: items.count(x) for x in items}
        times = min(left[x] // n for x, n in need.items())
        plan.append((times, list(need.items())))
        for x, n in need.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
                lengths.pop(bisect_left(lengths, x))

    at = len(lengths) - 1
    while at >= 0:
        long = lengths[at]
        room = capacity - long
        mate = _largest(left, lengths, room, long)
        if mate is None:
            take(long)
        elif mate == room or not _pair_fits(left, lengths, room, long):
            # An exact fit, or only one more piece fits: the longest such piece dominates.
            take(long, mate)
        elif not _triple_fits(left, lengths, room, long) and (third := _dominating_third(left, lengths, room, long, mate)):
            take(long, mate, third)
        else:
            at -= 1
            continue
        at = bisect_right(lengths, long) - 1
    return plan


def _largest(left: dict[int, int], lengths: list[int], room: int, *used: int) -> int | None:
    """The longest remaining length that fits into ``room``, beside the ``used`` pieces."""
    at = bisect_left(lengths, room + 1) - 1
    while at >= 0 and left[lengths[at]] <= used.count(lengths[at]):
        at -= 1
    return lengths[at] if at >= 0 else None


def _smallest(left: dict[int, int], lengths: list[int], number: int, used: int) -> list[int]:
    """The ``number`` shortest remaining pieces, beside one of length ``used``."""
    found: list[int] = []
    for length in lengths:
        found += [length] * min(number - len(found), left[length] - (length == used))
        if len(found) >= number:
            break
    return found


def _pair_fits(left: dict[int, int], lengths: list[int], room: int, used: int) -> bool:
    found = _smallest(left, lengths, 2, used)
    return len(found) == 2 and sum(found) <= room


def _triple_fits(left: dict[int, int], lengths: list[int], room: int, used: int) -> bool:
    found = _smallest(left, lengths, 3, used)
    return len(found) == 3 and sum(found) <= room


def _dominating_third(left: dict[int, int], lengths: list[int], room: int, used: int, mate: int) -> int | None:
    """The piece that with ``used`` and ``mate`` dominates every other set, where at most two more pieces fit.

    ``mate`` is at least as long as the longer piece of any other pair, so the
    pair dominates if its second piece is at least as long as any pair's shorter one.
    """
    third = _largest(left, lengths, room - mate, used, mate)
    if third is None:
        return None
    at = bisect_left(lengths, room // 2 + 1) - 1
    while at >= 0 and lengths[at] > third:
        shorter = lengths[at]
        partner = _largest(left, lengths, room - shorter, used, shorter)
        if left[shorter] > (shorter == used) and partner is not None and partner >= shorter:
            return None
        at -= 1
    return third


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest first, over groups of equally filled sequences."""
    rooms: list[int] = []
    groups: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def put(times: int, room: int, items: list[tuple[int, int]]) -> None:
        if room not in groups:
            groups[room] = []
            insort(rooms, room)
        groups[room].append((times, items))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if n >= each:
                    put(n // each, capacity - each * length, [(length, each)])
                if n % each:
                    put(1, capacity - n % each * length, [(length, n % each)])
                break
            room = rooms[at]
            times, items = groups[room].pop()
            if not groups[room]:
                del groups[room]
                rooms.pop(at)
            each = min(room // length, n)
            filled = min(times, n // each)
            put(filled, room - each * length, [*items, (length, each)])
            if times > filled:
                put(times - filled, room, items)
            n -= filled * each
    return [group for found in groups.values() for group in found]


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """For every length, which of its pieces (by number) go to which sequences and offsets."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, items in plan:
        offset = 0
        for length, each in items:
            first = used.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            used[length] = first + times * each
            offset += length * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"], dtype="int64") \
        .sort_values(["length", "first"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces.

    The pieces of one length are numbered in groups by a hash of their row, so
    a length that very many pieces share is spread over many tasks.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_packing(counts, capacity))
    groups = max(1, sum(counts.values()) // NUMBERED_TOGETHER)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_number", F.row_number().over(order)).join(starts, ["length", "_group"])

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys = places["length"].to_numpy() * (1 << 48) + places["first"].to_numpy()
        at = places.iloc[np.searchsorted(keys, length.to_numpy() * (1 << 48) + number.to_numpy(), "right") - 1]
        rank = number.to_numpy() - at["first"].to_numpy()
        each = at["each"].to_numpy()
        return pd.DataFrame({"sequence_id": at["sequence"].to_numpy() + rank // each,
                             "offset": at["offset"].to_numpy() + rank % each * length.to_numpy()})

    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_number") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document's ids are followed by ``end_id``. Only documents longer than
    ``capacity`` are cut. Null and empty texts consist of ``end_id`` alone, rows
    with a null id are packed too, repeated rows are packed as often as they
    occur, an empty table gives an empty one, and other columns are ignored.
    """
    return pack_pieces(cut_lineage(token_pieces(docs, tokenizer_path, capacity, end_id)), capacity)
