"""Reading corpus tables and taking bounded training samples from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import share_package


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``embeddings``, ...) below ``root``."""
    share_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limits: dict[int, int]) -> DataFrame:
    """Documents with a 0/1 ``label``, at most ``limits[value]`` of each value.

    The rows with the smallest hash of their id are taken, so the sample does
    not depend on partitioning. Its ids are few by construction, which is why
    they may be broadcast: no document text is shuffled. Null ids and labels
    are left out; an id labelled twice counts once, with its larger label.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(*limits))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    )
    picked = None
    for value, limit in limits.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        picked = part if picked is None else picked.unionByName(part)
    return docs.join(F.broadcast(picked), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, weight: np.ndarray | None = None,
                 steps: int = 30) -> np.ndarray:
    """Coefficients of a ridge logistic regression by Newton steps; column 0 of ``x`` is not penalised."""
    weight = np.ones(len(y)) if weight is None else weight
    beta = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weight * (y - p)) - penalty * beta
        curvature = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))
