"""Every job that SQL can state gives the same rows as its reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import os

import duckdb
import pytest

from kestrel.plans import jobs
from kestrel.plans.reference_sql import REFERENCE_SQL

TABLES = ("tree_files", "manifest_docs", "repo_tags", "doc_pages", "spell_report", "run_requests")


def _duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(_plain(v) for v in row) for row in result.fetchall()]


def _plain(value):
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _spark_rows(df, columns):
    out = []
    for row in df.select(*columns).collect():
        out.append(tuple(_plain(row[c]) for c in columns))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    columns, expected = _duck_rows(root, REFERENCE_SQL[name])
    actual = _spark_rows(getattr(jobs, name)(spark, root), columns)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
