"""Exact search for the largest inner products, pruned by segment statistics.

A vector is cut into segments, each described by its mean and its deviation. By
the Cauchy-Schwarz inequality these bound the inner product of two vectors, and
so their distance, and the bound tightens as segments get shorter. Candidates
that the coarse bound cannot rule out meet the finer ones, and only survivors of
all are multiplied out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from kestrel.llm.vector_blocks import best_of_rows, nearest, paired_products

# Number of segments, coarse to fine.
RESOLUTIONS = (4, 16)
SCALE = 64
QUERIES_TOGETHER = 128
# Share of surviving pairs from which multiplying whole matrices is quicker than pair by pair.
MANY = 0.01


def scaled(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Components as whole numbers: ``floor(scale * x)``."""
    return np.floor(scale * vectors)


def exact_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """A type that holds every sum of products of two rows exactly: Python's own numbers if nothing smaller does."""
    largest = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    return np.float64 if largest < 2 ** 53 else np.int64 if largest < 2 ** 62 else object


def _whole(values: np.ndarray, kind: type) -> np.ndarray:
    """Whole numbers held as floats, as numbers of another type."""
    return np.vectorize(int, otypes=[object])(values) if kind is object else values.astype(kind)


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object and len(scores) and max(map(abs, scores)) >= 2 ** 63:
        raise OverflowError("an inner product does not fit a long integer")
    return scores.astype(np.int64)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, times the root of its length.

    The inner product of two rows of statistics is an upper bound of that of the vectors.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = np.stack([part.mean(axis=1) * np.sqrt(part.shape[1]) for part in parts], axis=1)
    spreads = np.stack([part.std(axis=1) * np.sqrt(part.shape[1]) for part in parts], axis=1)
    return np.hstack([means, spreads])


def search_block(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of whole-number components for each query of a block."""
    asked, offered = scaled(queries), scaled(candidates)
    levels = [(segment_statistics(asked, n), segment_statistics(offered, n)) for n in RESOLUTIONS]
    kind = exact_type(asked, offered)
    # Bounds are computed with rounded numbers, so they give way by the largest rounding error.
    slack = 1e-9 * (np.linalg.norm(asked, axis=1).max() * np.linalg.norm(offered, axis=1).max() + 1)
    exact_asked, exact_offered = _whole(asked, kind), _whole(offered, kind)
    found = []
    for start in range(0, len(asked), QUERIES_TOGETHER):
        block = slice(start, start + QUERIES_TOGETHER)
        bound = levels[0][0][block] @ levels[0][1].T
        bound[own[block][:, None] == ids[None, :]] = -np.inf
        # The most promising candidates set the score that others must be able to reach.
        first = min(len(ids), 4 * k)
        promising = np.argpartition(-bound, first - 1, axis=1)[:, :first]
        reached = np.einsum("qd,qcd->qc", asked[block], offered[promising])
        reached[np.isneginf(np.take_along_axis(bound, promising, 1))] = -np.inf
        least = -np.partition(-reached, min(k, first) - 1, axis=1)[:, min(k, first) - 1] if first >= k else np.full(len(reached), -np.inf)
        rows, columns = np.nonzero((bound >= least[:, None] - slack) & ~np.isneginf(bound))
        for left, right in levels[1:]:
            keep = (left[block] @ right.T)[rows, columns] >= least[rows] - slack
            rows, columns = rows[keep], columns[keep]
        if len(rows) > MANY * bound.size and kind is np.float64:
            scores = _as_long((asked[block] @ offered.T)[rows, columns])
        else:
            scores = _as_long(paired_products(exact_asked[block], exact_offered, rows, columns))
        able = scores >= least[rows] - slack
        rows, columns, scores = rows[able], columns[able], scores[able]
        best = best_of_rows(scores, rows, columns, k)
        found.append((rows[best] + start, columns[best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def search(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: exactly the ``k`` largest whole-number inner products of every query.

    Vectors that are null or empty, or hold null or non-finite components, take
    no part, nor do rows without an id. A candidate row occurring twice is found
    twice. Components may have any size; a score that does not fit a long integer
    is an error. Empty tables give an empty result, and other columns are ignored.
    """
    return nearest(queries, candidates, k, search_block, "long")
