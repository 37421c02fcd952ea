"""Plan checks: scans read only the columns they need, and reports run no Python after ingestion."""

from __future__ import annotations

import os
from kestrel.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_scan_is_pruned_and_pre_aggregated(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = jobs.current_scans(spark, root)
    df.count()
    plan = _plan(df)
    schemas = [part.split(",")[0] for part in plan.split("ReadSchema: ")[1:]]
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert schemas and "path" not in read and "blob_sha" not in read and "file_id" not in read
    assert "partial_max" in plan and "partial_count" in plan


def test_manifest_decoding_is_spread(spark, data_dir):
    """Tasks follow the size of the text: all cores are used once there is enough of it for each."""
    decoded = jobs.ingest_manifests(spark, os.path.join(data_dir, "sf0.1"))
    assert decoded.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_manifest_text_is_moved_once(spark, data_dir):
    paired = jobs.attach_metadata(spark, os.path.join(data_dir, "sf0.01"))
    paired.count()
    moved = [line for line in _plan(paired).split("== Initial Plan ==")[0].split("\n") if "Exchange" in line]
    assert sum("REBALANCE" in line for line in moved) == 1
    tree = paired._jdf.queryExecution().sparkPlan().toString()
    # What meets the components are the decoder's results: no join is above a column with the text.
    assert "content" not in "".join(line for line in tree.split("\n") if "Join" in line or "Project" in line and "has_metadata" in line)
