"""Version labels, order, resolution and rendering of the stability matrix."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.functions.versions import parse_version
from kestrel.operators import versions as ver
from tests.helpers import inventory, metadata


def test_parse_rules(spark):
    labels = ["v0.1.2", "0.1.2", "vv0.1.2", "v0.01.2-SNAPSHOT", "v1.2", "v1.2.3-rc1", "pdata/v1.2.3", " v1.2.3",
              "release-1.2", "v1.2.3-SNAPSHOT-SNAPSHOT"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {r.label: r.canonical for r in df.select("label", parse_version("label").getField("label").alias(
        "canonical")).collect()}
    assert got == {"v0.1.2": "v0.1.2", "0.1.2": "v0.1.2", "vv0.1.2": "v0.1.2", "v0.01.2-SNAPSHOT": "v0.1.2-SNAPSHOT",
                   "v1.2": None, "v1.2.3-rc1": None, "pdata/v1.2.3": None, " v1.2.3": None,
                   "release-1.2": None, "v1.2.3-SNAPSHOT-SNAPSHOT": None}


def test_order(spark):
    df = spark.createDataFrame([("v0.100.0",), ("v0.99.0",), ("v0.100.0-SNAPSHOT",), ("v0.99.1",)], "v string")
    ordered = [r.v for r in df.orderBy(parse_version("v").getField("key")).collect()]
    assert ordered == ["v0.99.0", "v0.99.1", "v0.100.0-SNAPSHOT", "v0.100.0"]


def _stored(spark, rows):
    df = spark.createDataFrame(rows, "distribution string, version string")
    parsed = parse_version(F.col("version"))
    return df.select("distribution", "version", parsed.getField("is_snapshot").alias("is_snapshot"),
                     parsed.getField("key").alias("version_key"))


def test_resolution_rules(spark):
    stored = _stored(spark, [
        ("core", "v0.90.0"), ("core", "v0.100.0"), ("core", "v0.102.0-SNAPSHOT"),
        ("contrib", "v0.95.0-SNAPSHOT"),
    ])
    targets = spark.createDataFrame([(t,) for t in ["v0.100.0", "v0.101.0", "v0.80.0", "v0.102.0-SNAPSHOT",
                                                     "v0.95.0-SNAPSHOT"]], "label string")
    parsed = parse_version(F.col("label"))
    targets = targets.select(parsed.getField("label").alias("target_version"),
                             parsed.getField("key").alias("target_key"))
    got = {(r.target_version, r.distribution): (r.resolved_version, r.status, r.mismatch)
           for r in ver.resolve_versions(targets, stored).collect()}
    assert got[("v0.100.0", "core")] == ("v0.100.0", "exact", False)
    assert got[("v0.101.0", "core")] == ("v0.100.0", "not_newer", True)
    assert got[("v0.80.0", "core")] == ("v0.90.0", "oldest", True)
    assert got[("v0.102.0-SNAPSHOT", "core")] == ("v0.102.0-SNAPSHOT", "exact", False)
    assert got[("v0.101.0", "contrib")] == (None, "no_release", True)
    assert got[("v0.95.0-SNAPSHOT", "contrib")] == ("v0.95.0-SNAPSHOT", "exact", False)
