"""Fingerprints, keys and components against direct computation."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import simhash_dedup as sd
from kestrel.llm.components import smallest_reachable
from tests.llm.helpers import documents, odd_documents


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in prints}


def test_fingerprints():
    for text in [None, "", "one", "Two words", "three little words", "ÄB c d\x0be f a b a b a b", "a b c d e f g " * 9]:
        assert sd.fingerprint(text) == plain_fingerprint(text)


def test_keys_find_every_pair_within_two_bits():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2 ** 63, 300, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for _ in range(40):
        bits = [rng.choice(64, rng.integers(0, 3), replace=False) for _ in values]
        changed = values ^ np.array([sum(1 << int(b) for b in some) for some in bits], np.uint64)
        own, near = sd.match_keys(values)[0], sd.match_keys(changed)[1]
        assert all(set(a) & (set(b) - {-1}) for a, b in zip(own.tolist(), near.tolist()))


def test_components_match_a_full_comparison(spark):
    base = [" ".join(f"w{(i * j) % 97}" for i in range(40 + j)) for j in range(1, 12)]
    texts = [*base, *base[:4], *(t + " end" for t in base), *(t.replace("w1 ", "w2 ", 1) for t in base), "", " ", None]
    rows = sd.near_duplicates(documents(spark, texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{fp:016x}" for i, fp in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_components(prints)


def test_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 230)]
    found = {r["node"]: r["component"] for r in smallest_reachable(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(200, 230)}}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = sd.near_duplicates(docs).collect()
    assert len(rows) == 8
    assert {r["component_id"] for r in rows if r["doc_id"] in (1, 2, 6)} == {1}
    kept = sd.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.select("doc_id").collect()) == [0, 1, 3, 3, 4, 5]
    assert sd.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_link_others(spark):
    prints = [(7, 0b0000), (None, 0b0011), (5, 0b1111), (None, 1 << 40), (None, 1 << 60), (9, 1 << 60)]
    docs = spark.createDataFrame([(i, str(fp)) for i, fp in prints], "doc_id long, text string")
    given = docs.select("doc_id", F.col("text").cast("long").alias("fp"))
    original, sd.fingerprints = sd.fingerprints, lambda *_: given
    try:
        rows = sd.near_duplicates(docs).collect()
    finally:
        sd.fingerprints = original
    assert sorted((int(r["fingerprint"], 16), r["component_id"] or -1) for r in rows) == [
        (0, 5), (0b0011, 5), (0b1111, 5), (1 << 40, 5), (1 << 60, 5), (1 << 60, 5)]
