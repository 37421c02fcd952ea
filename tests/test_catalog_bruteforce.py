"""Laws of merged catalogs and changelogs over the sample tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import merge as mrg
from kestrel.plans import jobs
from kestrel.plans.catalog import Catalog


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_merged_catalogs(spark, root):
    catalog = Catalog(spark, root, materialize=True)
    targets = catalog.release_targets()
    sides = {}
    for r in mrg.inventory_sides(catalog.inventory, catalog.resolve(targets)).collect():
        sides.setdefault((r.target_version, r.component_type, r.name), []).append(r)
    merged = catalog.merged(targets).collect()
    assert len(merged) == len(sides)
    for row in merged:
        rows = sides[(row.target_version, row.component_type, row.name)]
        core = [r for r in rows if r.distribution == "core"]
        listed = {d for r in rows if r.metadata and r.metadata.status for d in r.metadata.status.distributions or []}
        assert row.source_repo == ("core" if core else "contrib")
        assert row.subtype in {r.subtype for r in core or rows}
        assert row.has_metadata == any(r.metadata for r in rows)
        assert set(row.distributions or []) <= listed and list(row.distributions or []) == sorted(row.distributions or [])
        if len(rows) == 2 and len(core) == 1:
            assert set(row.distributions) == listed


def test_merged_catalogs_hold_no_metrics(spark, root):
    catalog = Catalog(spark, root)
    merged = catalog.merged(catalog.release_targets())
    assert merged.schema["metadata"].dataType.names == ["status"]


def test_swapped_sides_swap_changes(spark, root):
    newest, older = [r.version for r in Catalog(spark, root).stored.where("distribution = 'contrib' and not is_snapshot")
                     .orderBy(F.desc("version_key")).limit(2).collect()]
    there = {(r.component_type, r.change_kind, r.name, r.item, r.old_value, r.new_value)
             for r in jobs.diff_inventories(spark, root, older, newest).collect() if r.change_kind in ("stability", "distribution")}
    back = {(r.component_type, r.change_kind, r.name, r.item, r.new_value, r.old_value)
            for r in jobs.diff_inventories(spark, root, newest, older).collect() if r.change_kind in ("stability", "distribution")}
    assert there == back


def test_unparsable_versions_are_refused(spark, data_dir):
    with pytest.raises(ValueError, match="nonsense"):
        jobs.diff_inventories(spark, os.path.join(data_dir, "sf0.001"), "nonsense", "v0.102.0")


def test_reports_from_the_stored_catalog(spark, data_dir, tmp_path):
    root, store = os.path.join(data_dir, "sf0.001"), str(tmp_path / "store")
    first = {tuple(r) for r in jobs.backfill_catalog(spark, root, store).collect()}
    assert {tuple(r) for r in jobs.backfill_catalog(spark, root, store).collect()} == first
    assert sorted(map(str, jobs.release_changelog(spark, root, store).collect())) == sorted(
        map(str, jobs.release_changelog(spark, root).collect()))
    removed = {r.distribution: (r.removed, r.releases) for r in jobs.remove_snapshots(spark, root, store_root=store).collect()}
    assert {d: (0, n) for d, (_, n) in removed.items()} == {
        r.distribution: (r.removed, r.releases) for r in jobs.remove_snapshots(spark, root, store_root=store).collect()}


def test_large_manifest_ids_and_whole_messages(spark):
    from kestrel.operators.inventory import attach_metadata

    large = 9007199254740993
    components = spark.createDataFrame([(1, "receiver/a"), (1, "receiver/b"), (1, "receiver/c"), (1, "receiver/d")],
                                       "scan_id long, directory string")
    manifests = spark.createDataFrame([(large, 1, "receiver/a/metadata.yaml", "type: a"),
                                       (2, 1, "receiver/c/metadata.yaml", "a: [1"), (3, 1, "receiver/d/metadata.yaml", "\t\n\t# x")],
                                      "manifest_id long, scan_id long, path string, content string")
    found = {r.directory[-1]: r for r in attach_metadata(components, manifests).collect()}
    assert (found["a"].manifest_id, found["b"].manifest_id) == (large, None)
    assert "line 1, column" in found["c"].parse_error
    assert found["d"].reason == "blank"
