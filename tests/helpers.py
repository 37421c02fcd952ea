"""Small catalog inputs built by the tests themselves."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kestrel.functions.versions import parse_version
from kestrel.operators.manifests import normalized_metadata

INVENTORY_DDL = (
    "distribution string, version string, component_type string, subtype string, name string,"
    " directory string, metadata_json string"
)


def metadata(stability=None, distributions=None, **extra):
    """A manifest's kept keys as JSON text; ``None`` arguments are left out."""
    status = {}
    if stability is not None:
        status["stability"] = stability
    if distributions is not None:
        status["distributions"] = distributions
    doc = {"type": "t", **extra}
    if status:
        doc["status"] = status
    return json.dumps(doc)


def inventory(spark, rows):
    """Inventory rows ``(distribution, version, type, subtype, name, metadata_json)``."""
    full = []
    for d, v, t, sub, name, meta in rows:
        directory = f"{t}/{sub}/{name}" if sub else f"{t}/{name}"
        full.append((d, v, t, sub, name, directory, meta))
    df = spark.createDataFrame(full, INVENTORY_DDL)
    parsed = parse_version(F.col("version"))
    return df.select(
        "distribution", "version", "component_type", "subtype", "name", "directory",
        normalized_metadata(F.col("metadata_json")).alias("metadata"),
        F.col("metadata_json").isNotNull().alias("has_metadata"),
        parsed.getField("is_snapshot").alias("is_snapshot"),
        parsed.getField("key").alias("version_key"),
    )


def resolutions(spark, rows):
    """``(target_version, distribution, resolved_version)`` rows."""
    return spark.createDataFrame(rows, "target_version string, distribution string, resolved_version string")
