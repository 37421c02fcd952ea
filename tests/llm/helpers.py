"""Small corpora built by the tests, with the odd rows every operator must take."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, score double, label int, fp long"


def documents(spark, texts, first=0):
    """Rows with ids counted from ``first``; columns after ``source`` clash with names that operators use."""
    rows = [(first + i, text, "en", "src", 1.5, 7, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def odd_documents(spark):
    """Null id, null and empty texts, repeated rows, one very long text and one very long word."""
    rows = [(None, "no id here", None, None, None, None, None), (1, None, "en", None, 0.0, 0, 0),
            (2, "", "en", "s", 0.0, 0, 0), (3, "twice the same", "en", "s", 0.0, 0, 0),
            (3, "twice the same", "en", "s", 0.0, 0, 0), (4, "word and more words " * 5000, "en", "s", 0.0, 0, 0),
            (5, "x1" * 30000, "en", "s", 0.0, 0, 0), (6, " \n\t ", "fr", "s", 0.0, 0, 0)]
    return spark.createDataFrame(rows, DOCS)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
