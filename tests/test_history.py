"""History reports and pairing jobs, checked against brute-force versions built from simpler jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kestrel.plans import jobs
from tests.conftest import rows_of
from tests.helpers import inventory, metadata
from tests.test_refresh import key


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_attach_metadata(spark, root):
    manifests = {(r.scan_id, r.path): r.manifest_id
                 for r in spark.read.parquet(f"{root}/manifest_docs.parquet").collect()}
    usable = {r.manifest_id: r.has_metadata for r in jobs.ingest_manifests(spark, root).collect()}
    for r in jobs.attach_metadata(spark, root).collect():
        directory = "/".join(x for x in (r.component_type, r.subtype, r.name) if x is not None)
        manifest = manifests.get((r.scan_id, f"{directory}/metadata.yaml"))
        assert r.manifest_id == manifest
        assert r.has_metadata == (manifest is not None and usable[manifest])


def test_manifest_error_summary(spark, root):
    counting = {r.scan_id: (r.distribution, r.version) for r in jobs.current_scans(spark, root).collect()}
    reasons = {r.manifest_id: r.reason for r in jobs.manifest_quarantine(spark, root).collect()}
    expected = {}
    for m in spark.read.parquet(f"{root}/manifest_docs.parquet").select("manifest_id", "scan_id").collect():
        if m.scan_id in counting and m.manifest_id in reasons:
            k = (*counting[m.scan_id], reasons[m.manifest_id])
            expected[k] = expected.get(k, 0) + 1
    got = {(r.distribution, r.version, r.reason): r.manifests for r in jobs.manifest_error_summary(spark, root).collect()}
    assert got == expected


def test_stability_timeline(spark, root):
    levels = {}
    for r in jobs.signal_stability(spark, root).where(~F.col("version").endswith("-SNAPSHOT")).collect():
        k = (r.distribution, r.component_type, r.name, r.signal)
        levels.setdefault(k, {})
        current = levels[k].get(r.version)
        levels[k][r.version] = r.level if current is None else max(current, r.level)
    expected = set()
    for k, by_version in levels.items():
        run = None
        for v in sorted(by_version, key=key):
            if run and run[0] == by_version[v]:
                run[2], run[3] = v, run[3] + 1
            else:
                if run:
                    expected.add((*k, *run))
                run = [by_version[v], v, v, 1]
        expected.add((*k, *run))
    got = {(r.distribution, r.component_type, r.name, r.signal, r.level, r.from_version, r.to_version, r.releases)
           for r in jobs.stability_timeline(spark, root).collect()}
    assert got == expected


def test_inventory_counts(spark, root):
    inventory = jobs.scan_inventory(spark, root).collect()
    versions = jobs.list_versions(spark, root).collect()
    rows = {(r.distribution, r.version, r.component_type): r for r in jobs.inventory_counts(spark, root).collect()}
    for tree in {v.distribution for v in versions}:
        total = rows[(tree, None, None)]
        mine = [i for i in inventory if i.distribution == tree]
        assert total.components == len(mine)
        assert total.with_metadata == sum(1 for i in mine if i.has_metadata)
        assert total.versions == sum(1 for v in versions if v.distribution == tree)
    for i in {(i.distribution, i.version, i.component_type) for i in inventory}:
        assert rows[i].components == sum(1 for x in inventory if (x.distribution, x.version, x.component_type) == i)


def test_release_changelog_pairs_and_self_diff(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pairs = {(r.old_version, r.new_version) for r in jobs.release_pairs(spark, root).collect()
             if r.distribution == "contrib"}
    texts = jobs.changelog_markdown(spark, root).collect()
    assert {(r.old_version, r.new_version) for r in texts} == pairs
    assert all(r.markdown.endswith("\n") and not r.markdown.endswith("\n\n") for r in texts)
    newest = max((p[1] for p in pairs), key=key)
    assert jobs.diff_inventories(spark, root, newest, newest).count() == 0


def test_source_changes(spark, root):
    scans = {(r.distribution, r.version): r.scan_id for r in jobs.current_scans(spark, root).collect()}
    files = {}
    for r in spark.read.parquet(f"{root}/tree_files.parquet").orderBy("file_id").collect():
        files.setdefault(r.scan_id, {})[r.path] = r.blob_sha
    held = {}
    for r in jobs.discover_components(spark, root).collect():
        held.setdefault(r.scan_id, set()).add((r.component_type, None, r.name))
    for r in jobs.discover_nested(spark, root).collect():
        held.setdefault(r.scan_id, set()).add((r.component_type, r.subtype, r.name))
    expected = {}
    for pair in jobs.release_pairs(spark, root).collect():
        a, b = (scans[(pair.distribution, v)] for v in (pair.old_version, pair.new_version))
        for component in held.get(a, set()) | held.get(b, set()):
            below = "/".join(x for x in component if x) + "/"
            old, new = ({p: h for p, h in files[s].items() if p.startswith(below)} for s in (a, b))
            same = [p for p in old if p in new and old[p] == new[p]]
            expected[(pair.distribution, pair.old_version, pair.new_version, *component)] = (
                len(new.keys() - old.keys()), len(old.keys() - new.keys()),
                len(old.keys() & new.keys()) - len(same), len(same))
    rows = jobs.source_changes(spark, root).collect()
    assert len(rows) == len(expected)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in rows} == expected


def test_publish_change_summaries(spark, root):
    pairs = {r.new_version: r for r in jobs.changelog_markdown(spark, root).collect()}
    requests = [r for r in jobs.version_mismatch_report(spark, root).where("distribution = 'contrib'").collect()
                if r.rule != "invalid"]
    got = {r.request_id: r for r in jobs.publish_change_summaries(spark, root).collect()}
    assert got.keys() == {r.request_id for r in requests}
    for r in requests:
        row, pair = got[r.request_id], pairs.get(r.resolved_version)
        assert (row.target_version, row.new_version) == (r.target_version, r.resolved_version)
        assert row.old_version == (pair.old_version if pair else None)
        assert (row.summary is None) == (pair is None)
        if pair and r.target_version == r.resolved_version:
            assert row.summary == pair.markdown


def test_every_removal_has_a_notice(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    key = ["old_version", "new_version", "component_type", "name"]
    assert rows_of(jobs.removal_notice(spark, root), key) == rows_of(jobs.removed_components(spark, root), key)
