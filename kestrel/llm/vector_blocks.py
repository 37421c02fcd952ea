"""Meeting every query vector with every candidate vector, block by block.

Queries and candidates are hashed into blocks of bounded size. Each pair of
blocks is one group, found by an equality join on both block numbers, so any
number of tasks share the work and none holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 8_192
PAIRS_TOGETHER = 20_000

# search(queries, candidates, candidate ids, own ids, k) -> (query positions, candidate positions, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        wide, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))


def nearest(queries: DataFrame, candidates: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best candidates of every query, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. ``search`` returns at least the
    ``k`` best of one pair of blocks. A query never meets rows of its own id.
    Vectors only meet those of the same length. Repeated query rows count once.
    """
    wanted = queries.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])
    usable = candidates.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    query_blocks = max(1, -(-wanted.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-usable.count() // CANDIDATE_BLOCK))

    def blocked(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(own_blocks)).cast("int")
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                           F.size("embedding").alias("width"), number.alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    left = blocked(wanted, "q", query_blocks, "c", candidate_blocks).groupBy("q", "c", "width")
    right = blocked(usable, "c", candidate_blocks, "q", query_blocks).groupBy("q", "c", "width")

    def meet(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(offered):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        offered = offered.sort_values("vec_id", kind="stable")
        own, ids = asked["vec_id"].to_numpy(), offered["vec_id"].to_numpy()
        rows, columns, scores = search(np.stack(asked["embedding"]), np.stack(offered["embedding"]), own, ids, k)
        return pd.DataFrame({"query_id": own[rows], "vec_id": ids[columns], "score": scores})

    found = left.cogroup(right).applyInPandas(meet, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def best_of_rows(scores: np.ndarray, rows: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each row, ties to the smaller column."""
    order = np.lexsort((columns, -scores, rows))
    ordered = rows[order]
    first = np.searchsorted(ordered, ordered, "left")
    return order[np.arange(len(order)) - first < k]


def paired_products(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of ``left[rows]`` with ``right[columns]``, row by row, a bounded number at a time."""
    parts = [(left[rows[i:i + PAIRS_TOGETHER]] * right[columns[i:i + PAIRS_TOGETHER]]).sum(axis=1)
             for i in range(0, len(rows), PAIRS_TOGETHER)]
    return np.concatenate(parts) if parts else np.zeros(0, left.dtype)
