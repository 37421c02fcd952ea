"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

A fingerprint has 64 bits, cut into three segments. Two fingerprints that differ
in at most two bits have, for one of three fixed choices, one segment equal and
another one differing in at most one bit. The equal segment enters the key as it
is. The other is decoded to a codeword of the perfect (23, 12) Golay code, whose
12-bit index does not change under most single-bit errors. Where it does (a word
three bits from its codeword), the fingerprint also gets the keys of the five
codewords at distance four. So one fingerprint's own key is always among the
neighbour keys of any other within reach, and an equality join finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import smallest_reachable
from kestrel.session import cut_lineage

# Bit widths of the segments from the high end, and (equal segment, decoded segment) of each key.
SEGMENTS = (22, 21, 21)
CHOICES = ((0, 1), (1, 2), (2, 0))
MAX_DISTANCE = 2
HASH_SEED = 42

# Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles (unsigned 64 bits); no words give zero.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer words than a shingle is one shingle. Each bit is the strict majority
    of that bit over the shingles' XXH64 values, repeated shingles included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[shingle - 1:].tolist())], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every row of ``docs``; ``fp`` is the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(compute, "doc_id long, fp long")


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of every 23-bit word's halves, and the error patterns (up to six) of each remainder.

    The first pattern leads to the nearest codeword, at distance three or less.
    Remainders of distance three also have five patterns of weight four.
    """
    single = [_remainder(1 << i) for i in range(23)]
    halves = np.zeros((2, 4096), np.int64)
    for value in range(4096):
        for bit in range(12):
            if value >> bit & 1:
                halves[0, value] ^= single[bit]
                halves[1, value] ^= single[bit + 12] if bit < 11 else 0
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            remainder = 0
            for bit in bits:
                remainder ^= single[bit]
            patterns[remainder].append(sum(1 << bit for bit in bits))
    table = np.full((2048, 6), -1, np.int64)
    for remainder, found in enumerate(patterns):
        table[remainder, :len(found)] = found
    return halves, table


def match_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Own keys (n, 3) and neighbour keys (n, 18; -1 where unused) of unsigned 64-bit fingerprints."""
    halves, table = _decoder()
    edges = np.cumsum((0, *SEGMENTS))
    parts = [((values >> np.uint64(64 - int(edges[i + 1]))) & np.uint64((1 << SEGMENTS[i]) - 1)).astype(np.int64)
             for i in range(3)]
    own, near = [], []
    for number, (equal, decoded) in enumerate(CHOICES):
        word = parts[decoded]
        errors = table[halves[0, word & 4095] ^ halves[1, word >> 12]]
        index = (word[:, None] ^ errors) >> 11
        keys = np.where(errors >= 0, (number << 40) | (parts[equal][:, None] << 12) | index, -1)
        own.append(keys[:, :1])
        near.append(keys)
    return np.hstack(own), np.hstack(near)


def _keys(fp: pd.Series) -> pd.DataFrame:
    own, near = match_keys(fp.to_numpy(np.int64).view(np.uint64))
    return pd.DataFrame({"own": list(own), "near": [row[row >= 0] for row in near]})


def linked_fingerprints(groups: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints ``groups(fp)`` that differ in 1 to ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find fingerprints up to {MAX_DISTANCE} bits apart, not {max_distance}")
    keys = F.pandas_udf(_keys, "struct<own: array<long>, near: array<long>>")
    keyed = cut_lineage(groups.select("fp", keys("fp").alias("keys")))
    own = keyed.select(F.explode("keys.own").alias("key"), F.col("fp").alias("a"))
    near = keyed.select(F.explode("keys.near").alias("key"), F.col("fp").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return own.join(near, "key").where((F.col("a") != F.col("b")) & (distance <= max_distance)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_distance`` bits apart. Equal fingerprints are
    first reduced to one row, so copies are never expanded into pairs.

    Null and empty texts have fingerprint zero and link like any other. Rows
    with a null id link like any other, but never name a component; one without
    any id has none. Repeated rows are repeated in the result, an empty table
    gives an empty one, and other columns of ``docs`` are not looked at.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = smallest_reachable(linked_fingerprints(groups, max_distance))
    members = groups.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    components = members.join(members.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return prints.join(components.select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest id stays.

    Rows with a null id are kept, since nothing identifies them as copies.
    """
    found = near_duplicates(docs, shingle, max_distance)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_copy"], "left_anti")
