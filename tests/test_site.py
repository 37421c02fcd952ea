"""The whole documentation update, and reports on unmaintained components, worked out by hand."""

from __future__ import annotations

import os

import pytest
from kestrel.operators import inventory as inv
from kestrel.plans import jobs
from tests.helpers import inventory, metadata


def test_flag_unmaintained(spark):
    cases = {"listed": metadata({"unmaintained": ["logs"]}), "no signals": metadata({"unmaintained": []}),
             "null signals": metadata({"unmaintained": None, "beta": ["logs"]}), "other": metadata({"Unmaintained": ["logs"]}),
             "none": metadata(), "no manifest": None}
    rows = inventory(spark, [("core", "v1.0.0", "receiver", None, name, text) for name, text in cases.items()])
    flagged = {r["name"] for r in inv.flag_unmaintained(rows).where("unmaintained").collect()}
    assert flagged == {"listed", "no signals", "null signals"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_site_is_written_as_files(spark, data_dir, tmp_path, folder):
    target = f"{tmp_path}/site"
    rows = {f"{r['docs_root']}/{r['path']}": r["content"] for r in jobs.update_docs_site(
        spark, os.path.join(data_dir, folder), target).collect()}
    files = {os.path.relpath(os.path.join(at, name), target): os.path.join(at, name) for at, _, names in os.walk(target) for name in names}
    assert set(files) == set(rows) and rows
    for path, file in files.items():
        with open(file, newline="", encoding="utf-8") as text:
            assert text.read() == rows[path]
    report = spark.read.parquet(f"{target}.report")
    assert report.selectExpr("sum(pages_updated)").first()[0] == len(rows)
