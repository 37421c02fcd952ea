"""Document quality by co-training a text classifier and a page classifier.

One classifier sees what a text consists of (characters and words), the other how
the page is laid out and where it comes from. Starting from labelled documents,
each labels the unlabelled ones it is surest of for the other, over some rounds.
All unlabelled documents take part: Spark scores them in every round and adds up
what a classifier learns from those chosen. Their calibrated outputs are then
combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.corpus import fit_logistic, labelled_sample, sigmoid
from kestrel.session import cut_lineage

# At most this many labelled documents of each class train the classifiers.
LABELLED_ROWS = {0: 6_000, 1: 12_000}
# In round n each view hands over n times this share of the unlabelled documents, which weigh together
# as much as the same share of the labelled ones. Log-odds nearer to zero than SURE are never handed over.
ROUNDS, STEPS = 5, 2
EXCHANGED = 0.05
SURE = 2.0
# Log-odds are told apart in steps of a tenth when the surest documents are chosen.
LEVELS = 10
BINS = 8
SOURCES = 16
KEEP = 0.5

LETTER_CASE = np.zeros(256, np.int64)
LETTER_CASE[65:91] = 1
LETTER_CASE[97:123] = 2
LETTER_CASE[48:58] = 3
LETTER_CASE[[9, 10, 11, 12, 13, 32]] = 4
LETTER_CASE[[ord(c) for c in ".,;:?'\"-()"]] = 5
LETTER_CASE[128:] = 6


def content_features(text: str) -> list[float]:
    """Shares of character classes, word lengths and repetition."""
    raw = text.encode("utf-8", "surrogatepass")
    size = max(1, len(raw))
    upper, lower, digits, spaces, stops, wide, symbols = (
        (shares := np.bincount(LETTER_CASE[np.frombuffer(raw, np.uint8)], minlength=7) / size)[[1, 2, 3, 4, 5, 6, 0]])
    words = raw.split()
    count = max(1, len(words))
    distinct = set(words)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / count
    return [upper / (upper + lower + 1e-9), digits, spaces, stops, wide, symbols, float(shares[0] > 0.01),
            sum(map(len, words)) / count, len(distinct) / count, repeats, max(map(len, words), default=0) / 100]


def page_features(text: str, lang: str | None, source: str | None) -> list[float]:
    """Length, line layout, and hashed language and source."""
    lines = text.split("\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    seen = len(set(lines)) / len(lines)
    words = text.count(" ") + len(lines)
    hashed = np.zeros(2 * SOURCES)
    hashed[zlib.crc32((lang or "").encode("utf-8", "surrogatepass")) % SOURCES] = 1
    hashed[SOURCES + zlib.crc32((source or "").encode("utf-8", "surrogatepass")) % SOURCES] = 1
    return [np.log1p(len(text)), np.log1p(len(lines)), np.log1p(lengths.mean()), np.log1p(lengths.max()),
            lengths.std() / (lengths.mean() + 1), seen, len(text) / words,
            sum(line[-1:] in ".!?" and line != "" for line in lines) / len(lines), *hashed]


@dataclass
class BinnedLogistic:
    """Logistic regression on features cut into equally filled bins, which are known by their numbers."""

    edges: np.ndarray
    beta: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return (x[:, :, None] > self.edges.T[None, :, :]).sum(axis=2).astype(np.uint8)

    def expand(self, bins: np.ndarray) -> np.ndarray:
        """A constant, then for every distinct edge whether the feature lies above it."""
        edge, column = np.nonzero(np.diff(self.edges, axis=0, prepend=-np.inf) > 0)
        return np.hstack([np.ones((len(bins), 1)), bins[:, column] > edge])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.expand(self.bins(x)) @ self.beta


def bin_edges(x: np.ndarray) -> np.ndarray:
    """Inner quantiles of every column, by bin and column."""
    if not len(x):
        return np.zeros((BINS - 1, x.shape[1]))
    return np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)


@dataclass
class QualityModel:
    content: BinnedLogistic
    page: BinnedLogistic
    calibration: np.ndarray

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        if not len(content):
            return np.zeros(0)
        views = np.stack([np.ones(len(content)), self.content.logit(content), self.page.logit(page)], axis=1)
        return sigmoid(views @ self.calibration)


def slopes(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """How many rows there are, then the gradient and the curvature of their log-likelihood at ``beta``."""
    p = sigmoid(x @ beta)
    return np.concatenate([[len(x)], x.T @ (y - p), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def surest(levels: dict[int, int], part: float, good: float) -> tuple[float, float]:
    """The levels up to which, and from which on, documents count as surely bad and surely good.

    ``levels`` counts documents by level. At least ``part`` of them all is taken, good
    ones making up the share ``good`` of it, as long as they are sure enough.
    """
    order = np.array(sorted(levels))
    n = np.array([levels[k] for k in order.tolist()], float)
    if not len(order):
        return -np.inf, np.inf
    low = order[min(np.searchsorted(np.cumsum(n), part * (1 - good) * n.sum()), len(n) - 1)]
    high = order[::-1][min(np.searchsorted(np.cumsum(n[::-1]), part * good * n.sum()), len(n) - 1)]
    return min(low, -SURE * LEVELS), max(high, SURE * LEVELS)


def _pool_levels(pool: DataFrame, models: list[BinnedLogistic]) -> list[dict[int, int]]:
    """For each view, how many unlabelled documents it puts on each level."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for views in _binned(batches, models):
            for view, (model, bins) in enumerate(zip(models, views)):
                level, n = np.unique(np.rint(model.expand(bins) @ model.beta * LEVELS).astype(np.int32), return_counts=True)
                yield pa.RecordBatch.from_pydict({"view": pa.array(np.full(len(n), view, np.int32)), "level": level, "n": n})
    rows = pool.mapInArrow(count, "view int, level int, n long").groupBy("view", "level").agg(F.sum("n").alias("n")).collect()
    return [{r["level"]: r["n"] for r in rows if r["view"] == view} for view in range(len(models))]


def _pool_slopes(pool: DataFrame, teachers: list[BinnedLogistic], limits: list[tuple[float, float]],
                 pupils: list[BinnedLogistic]) -> list[np.ndarray]:
    """For each view the summed ``slopes`` over the documents that the other view labels."""
    sizes = [1 + len(m.beta) + len(m.beta) ** 2 for m in pupils]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(size) for size in sizes]
        for views in _binned(batches, pupils):
            x = [model.expand(bins) for model, bins in zip(pupils, views)]
            for pupil, teacher in ((0, 1), (1, 0)):
                level = np.rint(x[teacher] @ teachers[teacher].beta * LEVELS)
                low, high = limits[teacher]
                chosen = (level <= low) | (level >= high)
                sums[pupil] += slopes(x[pupil][chosen], (level[chosen] > 0).astype(float), pupils[pupil].beta)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([np.concatenate(sums)], pa.list_(pa.float64()))})
    rows = pool.mapInArrow(add_up, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum"))
    total = np.zeros(sum(sizes))
    for row in rows.collect():
        total[row["pos"]] = row["sum"]
    return np.split(total, np.cumsum(sizes)[:-1])


def _binned(batches: Iterator[pa.RecordBatch], models: list[BinnedLogistic]) -> Iterator[list[np.ndarray]]:
    """The bin numbers of both views, from the bytes in which ``train`` keeps them."""
    widths = [model.edges.shape[1] for model in models]
    for batch in batches:
        raw = b"".join(batch.column("bins").to_pylist())
        yield np.split(np.frombuffer(raw, np.uint8).reshape(-1, sum(widths)), [widths[0]], axis=1)


def co_train(content: np.ndarray, page: np.ndarray, quality: np.ndarray, pool_of=None) -> QualityModel:
    """Train both views on labelled rows (``quality`` 0 or 1) and on a pool of unlabelled ones.

    ``pool_of`` gives the pool's table of bin numbers for the two views' models. A
    third of the labelled rows is kept back to calibrate and combine the views. In
    each round a view labels the documents of the pool that it is surest of, good
    and bad in the proportion of the labels, and the other one learns from them too.
    """
    rows = np.arange(len(quality))
    held, taught = (rows[::3], np.setdiff1d(rows, rows[::3])) if len(rows) >= 30 else (rows, rows)
    views, y = (content, page), quality[taught].astype(float)
    models = [BinnedLogistic(bin_edges(view), np.zeros(0)) for view in views]
    known = [model.expand(model.bins(view[taught])) for model, view in zip(models, views)]
    for model, x in zip(models, known):
        model.beta = fit_logistic(x, y)
    pool = pool_of(models) if pool_of and len(taught) else None
    for number in range(1, ROUNDS + 1 if pool is not None else 1):
        part = EXCHANGED * number
        teachers = [BinnedLogistic(m.edges, m.beta.copy()) for m in models]
        limits = [surest(levels, part, y.mean()) for levels in _pool_levels(pool, teachers)]
        for _ in range(STEPS):
            for model, x, sums in zip(models, known, _pool_slopes(pool, teachers, limits, models)):
                own, size = slopes(x, y, model.beta), len(model.beta)
                own += sums * (part * len(y) / max(1.0, sums[0]))
                penalty = np.r_[1e-6, np.ones(size - 1)]
                step = np.linalg.solve(own[1 + size:].reshape(size, size) + np.diag(penalty), own[1:1 + size] - penalty * model.beta)
                model.beta = model.beta + step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
    model = QualityModel(models[0], models[1], np.array([5.0, 0.0, 0.0]))
    if len(held):
        combined = np.stack([np.ones(len(held)), *(m.logit(v[held]) for m, v in zip(models, views))], axis=1)
        model.calibration = fit_logistic(combined, quality[held].astype(float), ridge=0.1)
    return model


def _features(text: pd.Series, lang: pd.Series, source: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    texts = [t if isinstance(t, str) else "" for t in text]
    content = np.array([content_features(t) for t in texts])
    page = np.array([page_features(t, a if isinstance(a, str) else None, b if isinstance(b, str) else None)
                     for t, a, b in zip(texts, lang, source)])
    return content, page


def _views(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
    content, page = _features(text, lang, source)
    return pd.DataFrame({"content": list(content), "page": list(page)})


def _inputs(docs: DataFrame) -> list[Column]:
    return [docs[name].cast("string") for name in ("text", "lang", "source")]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Co-train on ``docs``, by the ``quality`` column of ``labels``.

    Of the labelled rows a bounded sample is used, and only its features reach the
    Spark driver. All rows without a label, those without an id among them, form
    the pool; they are kept as one byte for each feature. Without any labelled
    row, every document scores as good.
    """
    rows = docs.select("doc_id", *(c.alias(n) for c, n in zip(_inputs(docs), ("text", "lang", "source"))))
    views = F.pandas_udf(_views, "struct<content: array<double>, page: array<double>>")
    sample = labelled_sample(rows, labels, "quality", LABELLED_ROWS).select("doc_id", "label", views("text", "lang", "source").alias("v")) \
        .select("doc_id", "label", "v.content", "v.page").toPandas().sort_values(["doc_id", "label"])
    width = [v.shape[1] for v in _features(pd.Series([""]), pd.Series([None]), pd.Series([None]))]
    content = np.array(sample["content"].tolist(), float).reshape(-1, width[0])
    page = np.array(sample["page"].tolist(), float).reshape(-1, width[1])

    def pool_of(models: list[BinnedLogistic]) -> DataFrame:
        @F.pandas_udf("binary")
        def bins(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
            both = [model.bins(view) for model, view in zip(models, _features(text, lang, source))] if len(text) else [[], []]
            return pd.Series([a.tobytes() + b.tobytes() for a, b in zip(*both)], dtype=object)
        known = labels.where(F.col("quality").isNotNull()).select("doc_id").distinct()
        return cut_lineage(rows.select("doc_id", bins("text", "lang", "source").alias("bins")).join(known, "doc_id", "left_anti").select("bins"))
    return co_train(content, page, sample["label"].to_numpy(int), pool_of)


def quality(docs: DataFrame, model: QualityModel) -> Column:
    """Probability (0 to 1) that a row of ``docs`` is a good document.

    It uses the columns ``text``, ``lang`` and ``source``, any of which may be
    null; a null text counts as empty.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
        return pd.Series(model.score(*_features(text, lang, source)), dtype="float64")

    return score(*_inputs(docs))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, quality, keep)`` of every document, with a model trained on ``labels``.

    Null texts count as empty. Rows with a null id and repeated rows are scored
    like any other, an empty table gives an empty one, and other columns are ignored.
    """
    model = train(docs, labels)
    return docs.select("doc_id", quality(docs, model).alias("quality")).withColumn("keep", F.col("quality") >= KEEP)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = KEEP) -> DataFrame:
    """``docs`` with all columns, without the rows whose quality is below ``threshold``."""
    return docs.where(quality(docs, train(docs, labels)) >= threshold)
