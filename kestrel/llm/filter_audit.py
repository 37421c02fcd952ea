"""How a corpus's filters overlap: what each removes in every order in which they could run.

Every part of the corpus keeps one sorted list per filter of the documents that
fail it. What a filter removes after others have run is the difference of its
list and the union of theirs. Lists are kept for one range of ids at a time, so
none grows with the corpus, and the sizes found in all ranges add up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

FEWEST_WORDS = 200
# Per cent of words that must be distinct, and of characters that may be capitals.
DISTINCT_WORDS, MOST_CAPITALS = 50, 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
# Short, repetitive, shouting, symbols, copy of an earlier document.
FILTERS = "ABCDE"


def gallop(ids: list[int], value: int, start: int) -> int:
    """The first position from ``start`` on whose id is not below ``value``: by growing steps, then bisection."""
    end, step = start, 1
    while end < len(ids) and ids[end] < value:
        start, end, step = end + 1, end + step, 2 * step
    return bisect_left(ids, value, start, min(end, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """The ids in any of some sorted lists: runs of one list are taken whole, up to the next id of another."""
    merged: list[int] = []
    heads = [(ids[0], number, 0) for number, ids in enumerate(lists) if ids]
    heapify(heads)
    while len(heads) > 1:
        _, number, start = heads[0]
        ids, other = lists[number], min(heads[1:3])[0]
        end = gallop(ids, other, start)
        merged += ids[start:end]
        # An id that both have is left to the other list.
        end += end < len(ids) and ids[end] == other
        if end < len(ids):
            heapreplace(heads, (ids[end], number, end))
        else:
            heappop(heads)
    for _, number, start in heads:
        merged += lists[number][start:]
    return merged


def difference(ids: list[int], others: list[int]) -> list[int]:
    """The ids of one sorted list that another one does not have."""
    left: list[int] = []
    start = at = 0
    while start < len(ids):
        at = gallop(others, ids[start], at)
        if at == len(others):
            return left + ids[start:]
        end = gallop(ids, others[at], start)
        left += ids[start:end]
        start = end + (end < len(ids) and ids[end] == others[at])
    return left


def text_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, fails)``: the filters that every document fails, as bits in the order of ``FILTERS``.

    The part is the document's language, empty if null. A copy is a text that a
    smaller id has too, anywhere in the table; a row without an id is never one.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text, length in zip(batch.column("text"), batch.column("length").to_pylist()):
                data = text.as_py()
                words = data.split()
                fails.append((len(words) < FEWEST_WORDS)
                             | (100 * len(set(words)) < DISTINCT_WORDS * len(words)) << 1
                             | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS * length) << 2
                             | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)
                digests.append(hashlib.blake2b(data, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "part", "fails", "digest"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.length(text).alias("length"), text.cast("binary").alias("text"),
    ).mapInArrow(judge, "doc_id long, part string, fails int, digest binary"))
    # Joined by id too, so that a text with very many copies is no hot key.
    originals = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")) \
        .withColumn("original", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return judged.join(originals, ["doc_id", "digest"], "left") \
        .select("doc_id", "part", F.when(copy, F.col("fails") + 16).otherwise(F.col("fails")).alias("fails"))


def _removals(batches: Iterator[pa.RecordBatch], filters: int) -> Iterator[pa.RecordBatch]:
    """What each filter removes of every part in each batch, after every set of other filters.

    Rows come in order of ids. The lists hold their numbers within the batch, which keeps repeated ids apart.
    """
    for batch in batches:
        columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("fails", "good", "toxic")}
        parts = batch.column("part").dictionary_encode()
        codes, rows = parts.indices.to_numpy(), []
        for code, part in enumerate(parts.dictionary.to_pylist()):
            own = codes == code
            documents = int(own.sum())
            failing = [np.flatnonzero(own & (columns["fails"] >> bit & 1 == 1)).tolist() for bit in range(filters)]
            good, toxic = (np.flatnonzero(own & columns[name]).tolist() for name in ("good", "toxic"))
            for before in range(1 << filters):
                gone = union([ids for bit, ids in enumerate(failing) if before >> bit & 1])
                for bit in range(filters):
                    if not before >> bit & 1:
                        removed = difference(failing[bit], gone)
                        rows.append((part, before, bit, documents, len(removed), *(
                            len(removed) - len(difference(removed, marked)) for marked in (good, toxic))))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.string(), pa.int32(), pa.int32()] + 4 * [pa.int64()])],
                names=["part", "before", "filter", "documents", "removed", "good", "toxic"])


def _orders(sizes: pd.DataFrame, filters: str) -> pd.DataFrame:
    """All orders of the filters over one part, from what each removes after every set of others."""
    after = {(row.before, row.filter): row for row in sizes.itertuples()}
    everything = (1 << len(filters)) - 1
    rows, shares = [], dict.fromkeys(filters, 0)
    for order in permutations(filters):
        before, kept = 0, int(sizes["documents"].iloc[0])
        for step, name in enumerate(order, 1):
            bit = filters.index(name)
            found = after[before, bit]
            kept -= found.removed
            shares[name] += found.removed
            rows.append((found.part, "".join(order), step, kept, found.removed, after[0, bit].removed - found.removed,
                         after[everything - (1 << bit), bit].removed, found.good, found.toxic))
            before |= 1 << bit
    report = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                         "good_lost", "toxic_lost"])
    return report.assign(shapley=[shares[order[step - 1]] for order, step in zip(report["filter_order"], report["step"])])


def audit_filters(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part of the corpus.

    ``failures`` has ``doc_id``, ``part`` and ``fails``, whose bits follow the
    letters of ``filters``. A step's row counts the documents ``kept`` after it,
    those ``removed`` by it, those that fail its filter but were gone before
    (``redundant``), those that fail no other filter (``unique_fails``), and the
    removed ones labelled good and toxic. ``shapley`` is what the step's filter
    removes in all orders together.

    Each row counts by itself, also repeated ones and those without an id, which
    have no label. An id labelled twice counts as good or toxic if one of its
    labels does. An empty table gives an empty report.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    # Rows without an id are spread by number, as they would all fall into one range.
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    ranges = cut_lineage(failures.join(marks, "doc_id", "left").select(
        "doc_id", unnamed.alias("unnamed"), "part", "fails",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )).repartitionByRange("doc_id", "unnamed").sortWithinPartitions("doc_id", "unnamed")
    sizes = ranges.mapInArrow(lambda batches: _removals(batches, len(filters)),
                              "part string, before int, filter int, documents long, removed long, good long, toxic long") \
        .groupBy("part", "before", "filter").agg(*(F.sum(name).alias(name) for name in ("documents", "removed", "good", "toxic")))
    return sizes.groupBy("part").applyInPandas(
        lambda part: _orders(part, filters),
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")
