"""Vector searches against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.llm import one_bit_search, segment_search

SCHEMA = "vec_id long, embedding array<float>, score double, width int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 32))
    points = centres[rng.integers(0, 12, 700)] + 0.6 * rng.standard_normal((700, 32))
    return (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)


def table(spark, vectors):
    odd = [(900, None), (920, []), (940, [None] * 32), (960, [float("nan")] * 32), (980, [float("inf")] * 32), (None, [1.0] * 32)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[i].tolist()) for i in range(30)] + odd
    return spark.createDataFrame([(i, v, 0.0, 1) for i, v in rows], SCHEMA).repartition(3)


def expected(rows, measure, k=20):
    found = {}
    for query, vector in rows:
        if query % 20 == 0:
            scored = sorted((-measure(vector, other), i) for i, other in rows if i != query)
            found[query] = [(i, -s) for s, i in scored[:k]]
    return found


def results(found):
    out: dict[int, list] = {}
    for row in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert len(out[row["query_id"]]) == row["rank"]
    return out


def test_exact_search(spark, vectors, monkeypatch):
    monkeypatch.setattr("kestrel.llm.vector_blocks.CANDIDATE_BLOCK", 200)
    monkeypatch.setattr("kestrel.llm.vector_blocks.QUERY_BLOCK", 20)
    docs = table(spark, vectors)
    whole = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in
             [*enumerate(vectors), *((1000 + i, vectors[i]) for i in range(30))]]
    assert results(segment_search.search(docs.where("vec_id % 20 = 0"), docs)) == expected(
        whole, lambda a, b: sum(x * y for x, y in zip(a, b)))


def test_one_bit_search_finds_nine_in_ten(spark, vectors):
    docs = table(spark, vectors)
    rows = [(i, v.astype(float)) for i, v in [*enumerate(vectors), *((1000 + i, vectors[i]) for i in range(30))]]
    exact = expected(rows, lambda a, b: float((a * b).sum()))
    found = results(one_bit_search.search(docs.where("vec_id % 20 = 0"), docs))
    assert found.keys() == exact.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) for q in exact)
    assert hits >= 0.9 * sum(map(len, exact.values()))
    assert all(abs(score - float((rows_by[q] * rows_by[i]).sum())) < 1e-12 for rows_by in [dict(rows)]
               for q, near in found.items() for i, score in near)


@pytest.mark.parametrize("search", [segment_search.search, one_bit_search.search])
def test_few_and_no_candidates(spark, search):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0.0, 1), (3, [0.5, 0.5], 0.0, 1), (4, [0.5, 0.5], 0.0, 1)], SCHEMA)
    assert [(r["rank"], r["vec_id"]) for r in search(few.where("vec_id = 0"), few).orderBy("rank").collect()] == [(1, 3), (2, 4)]
    assert search(few.limit(0), few.limit(0)).count() == 0
    assert search(few.where("vec_id = 0"), few.where("vec_id = 0")).count() == 0


def test_large_components_stay_exact(spark):
    """Neighbouring large numbers, which are equal once rounded, keep their order."""
    rng = np.random.default_rng(9)
    for size in (2.0 ** 21, 2.0 ** 24 - 8):
        points = np.concatenate([np.full((60, 4), size), np.zeros((60, 4))], axis=1) + rng.integers(0, 3, (60, 8))
        rows = [(i, v.tolist()) for i, v in enumerate(points)]
        whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
        found = segment_search.search(*(spark.createDataFrame([r for r in rows if r[0] % step == 0], "vec_id long, embedding array<double>")
                                        for step in (20, 1)))
        assert results(found) == expected(whole, lambda a, b: sum(x * y for x, y in zip(a, b)))
    huge = spark.createDataFrame([(0, [2.0 ** 40]), (1, [2.0 ** 40])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="does not fit"):
        segment_search.search(huge, huge).collect()
