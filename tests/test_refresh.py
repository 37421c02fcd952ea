"""Refresh jobs over a stored catalog, checked against brute-force versions of their rules."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
import yaml
from pyspark.sql import functions as F
from kestrel.plans import jobs
from kestrel.sources.store import CatalogStore
from tests.conftest import rows_of
from tests.helpers import inventory, metadata

VERSION = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+")


def label(text):
    """Canonical label by the version rule, or None."""
    if text is None:
        return None
    s = text.lstrip("v")
    snap = s.endswith("-SNAPSHOT")
    core = s[: -len("-SNAPSHOT")] if snap else s
    if not VERSION.fullmatch(core):
        return None
    major, minor, patch = (int(x) for x in core.split("."))
    return f"v{major}.{minor}.{patch}" + ("-SNAPSHOT" if snap else "")


def key(lbl):
    snap = lbl.endswith("-SNAPSHOT")
    parts = tuple(int(x) for x in lbl.lstrip("v").replace("-SNAPSHOT", "").split("."))
    return parts + (not snap,)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _listed(spark, root):
    scans = jobs.current_scans(spark, root).collect()
    return {(r.distribution, r.version) for r in scans}


def _inventory_counts(spark, root):
    counts = jobs.scan_inventory(spark, root).groupBy("distribution", "version").count().collect()
    return {(r.distribution, r.version): r["count"] for r in counts}


def test_nightly_refresh_twice(spark, root):
    store_root = tempfile.mkdtemp(prefix="store-")
    first = {(r.distribution, r.action): (r.version, r.components)
             for r in jobs.nightly_refresh(spark, root, store_root).collect()}
    listed = _listed(spark, root)
    counts = _inventory_counts(spark, root)
    tags = spark.read.parquet(f"{root}/repo_tags.parquet").collect()
    for tree in ("core", "contrib"):
        releases = [label(t.tag) for t in tags if t.distribution == tree and label(t.tag)
                    and not label(t.tag).endswith("-SNAPSHOT")]
        latest = max(releases, key=key) if releases else None
        if latest and (tree, latest) in listed:
            assert first[(tree, "release")] == (latest, counts.get((tree, latest), 0))
        else:
            assert (tree, "release") not in first
        snapshots = [v for d, v in listed if d == tree and v.endswith("-SNAPSHOT")]
        if snapshots:
            newest = max(snapshots, key=key)
            assert first[(tree, "snapshot")] == (newest, counts.get((tree, newest), 0))
    second = jobs.nightly_refresh(spark, root, store_root).collect()
    assert not [r for r in second if r.action == "release"]
    stored = CatalogStore(spark, store_root).versions().where("is_snapshot").groupBy("distribution").count()
    assert all(r["count"] == 1 for r in stored.collect())


def test_scan_requested_versions(spark, root):
    result = {r.request_id: (r.distribution, r.version, r.status)
              for r in jobs.scan_requested_versions(spark, root).collect()}
    listed = _listed(spark, root)
    requests = spark.read.parquet(f"{root}/run_requests.parquet").where(F.col("mode") == "specific").collect()
    stored = set()
    expected = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        lbl = label(r.version)
        if lbl is None or r.distribution is None or (r.distribution, lbl) not in listed:
            status = "error"
        elif bool(r.force) or (r.distribution, lbl) not in stored:
            status = "stored"
            stored.add((r.distribution, lbl))
        else:
            status = "skipped"
        expected[r.request_id] = (r.distribution, lbl if lbl is not None else r.version, status)
    assert result == expected


def test_replace_snapshots(spark, root):
    got = {r.distribution: (r.kept_version, r.removed, r.components)
           for r in jobs.replace_snapshots(spark, root).collect()}
    listed = _listed(spark, root)
    counts = _inventory_counts(spark, root)
    expected = {}
    for tree in {d for d, _ in listed}:
        snapshots = [v for d, v in listed if d == tree and v.endswith("-SNAPSHOT")]
        if snapshots:
            newest = max(snapshots, key=key)
            expected[tree] = (newest, len(snapshots) - 1, counts.get((tree, newest), 0))
    assert got == expected


def test_ingest_latest_release(spark, root):
    got = {r.distribution: (r.version, r.status, r.components) for r in jobs.ingest_latest_release(spark, root).collect()}
    listed = _listed(spark, root)
    counts = _inventory_counts(spark, root)
    tags = spark.read.parquet(f"{root}/repo_tags.parquet").collect()
    expected = {}
    for tree in {t.distribution for t in tags}:
        releases = [label(t.tag) for t in tags if t.distribution == tree and label(t.tag)
                    and not label(t.tag).endswith("-SNAPSHOT")]
        if not releases:
            expected[tree] = (None, "no_release", None)
            continue
        latest = max(releases, key=key)
        if (tree, latest) in listed:
            expected[tree] = (latest, "stored", counts.get((tree, latest), 0))
        else:
            expected[tree] = (latest, "no_listing", None)
    assert got == expected


def test_validate_reports_bad_requests_without_failing(spark, root):
    rows = jobs.validate_requests(spark, root).collect()
    assert {r.reason for r in rows} <= {"ok", "bad_version", "no_distribution", "unknown_distribution",
                                        "no_docs_root"}
    assert all(r.valid == (r.reason == "ok") for r in rows)


def _serve_in_turn(requests, tags, listed, stored):
    """The queue served one action after another; changes ``stored`` (tree -> versions)."""
    served = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        both = [(a, t) for t in ("core", "contrib") for a in ("release", "snapshot")]
        for action, tree in both if r.mode == "nightly" else [(r.mode, r.distribution)]:
            mine = stored.setdefault(tree, set())
            removed, version = 0, None
            if action == "release":
                version = max((v for t, v in tags if t == tree), key=key, default=None)
            elif action == "snapshot":
                version = max((v for t, v in listed if t == tree and v.endswith("-SNAPSHOT")), key=key, default=None)
            elif tree is not None:
                version = label(r.version)
            if tree is None or (action == "specific" and version is None):
                status = "error"
                version = None
            elif action == "release" and version is None:
                status = "no_release"
            elif (tree, version) not in listed:
                status = "no_listing"
            elif version in mine and action != "snapshot" and not (action == "specific" and r.force):
                status = "skipped"
            else:
                status = "stored"
                mine.add(version)
                if action == "snapshot":
                    old = {v for v in mine if v.endswith("-SNAPSHOT") and v != version}
                    removed = len(old)
                    mine -= old
            served[(r.request_id, action, tree)] = (version, status, removed)
    return served


@pytest.mark.parametrize("job", ["merge_inventories", "unmaintained_report", "stability_changes", "component_lifetimes",
                                 "diff_inventories", "inventory_counts", "export_inventory_yaml"])
def test_reports_from_the_store_equal_those_from_the_tables(spark, data_dir, shared_store, job):
    root = os.path.join(data_dir, "sf0.001")
    assert rows_of(getattr(jobs, job)(spark, root, store_root=shared_store)) == rows_of(getattr(jobs, job)(spark, root))


@pytest.fixture(scope="module")
def shared_store(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="store-") + "/store"
    jobs.backfill_catalog(spark, os.path.join(data_dir, "sf0.001"), folder)
    return folder
