"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector's direction from the centre is rotated at random and each coordinate
reduced to its sign. From the packed signs and two numbers per vector, the inner
product with any query can be estimated, with a known error. Candidates whose
upper bound reaches the best true products so far are compared with their full vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.vector_blocks import best_of_rows, nearest, paired_products

SEED = 7
QUERIES_TOGETHER = 128
# Half-width of the error interval in standard deviations of the estimate.
CONFIDENCE = 1.9


def rotation(width: int) -> np.ndarray:
    """The random rotation for vectors of ``width`` components, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distances from the centre, and each code's inner product with its own direction."""
    shifted = vectors - centre
    norms = np.linalg.norm(shifted, axis=1)
    turned = shifted @ rotation(vectors.shape[1]) / np.maximum(norms, 1e-300)[:, None]
    fit = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.maximum(fit, 1e-6)


def search_block(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest ``k`` candidates found for each query of a block, with exact inner products."""
    width = candidates.shape[1]
    centre = candidates.mean(axis=0)
    bits, norms, fit = encode(candidates, centre)
    signs = (np.unpackbits(bits, axis=1, count=width).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(width))
    turned = (queries @ rotation(width)).astype(np.float32)
    base = queries @ centre
    error = CONFIDENCE * norms * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(1, width - 1))
    lengths = np.linalg.norm(queries, axis=1)
    found = []
    for start in range(0, len(queries), QUERIES_TOGETHER):
        block = slice(start, start + QUERIES_TOGETHER)
        estimate = (turned[block] @ signs.T) * (norms / fit) + base[block][:, None]
        spread = lengths[block][:, None] * error
        other = own[block][:, None] != ids[None, :]
        # The true products of the most promising candidates set what others must be able to reach.
        estimate[~other] = -np.inf
        first = min(len(ids), 4 * k)
        promising = np.argpartition(-estimate, first - 1, axis=1)[:, :first]
        reached = np.einsum("qd,qcd->qc", queries[block], candidates[promising])
        reached[~np.take_along_axis(other, promising, 1)] = -np.inf
        last = min(k, first) - 1
        least = -np.partition(-reached, last, axis=1)[:, last]
        least -= 1e-9 * np.abs(np.where(np.isinf(least), 0, least))
        upper = estimate + spread
        np.put_along_axis(upper, promising, np.inf, axis=1)
        rows, columns = np.nonzero((upper >= least[:, None]) & other)
        scores = paired_products(queries[block], candidates, rows, columns)
        best = best_of_rows(scores, rows, columns, k)
        found.append((rows[best] + start, columns[best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def search(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: up to ``k`` nearest candidates by inner product of every query.

    Scores are exact; a true neighbour is missed only where its estimate errs by
    more than the bound. Vectors that are null, empty or all zero, or hold null or
    non-finite components, take no part, nor do rows without an id. Empty tables
    give an empty result, and other columns are ignored.
    """
    def pointed(rows: DataFrame) -> DataFrame:
        return rows.where(F.exists("embedding", lambda x: x != 0))
    return nearest(pointed(queries), pointed(candidates), k, search_block, "double")
