"""Inventory documents: export then import gives the inventory back."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pytest
import yaml

from kestrel.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_trip(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    key = ["distribution", "version", "component_type", "subtype", "name", "has_metadata"]
    back = sorted((tuple(r[c] for c in key) for r in jobs.import_inventory_yaml(spark, root).collect()), key=repr)
    inventory = sorted((tuple(r[c] for c in key) for r in jobs.scan_inventory(spark, root).collect()), key=repr)
    assert back == inventory


def test_documents_for_every_type(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = {r.path: r.content for r in jobs.export_inventory_yaml(spark, root).collect()}
    versions = {(r.distribution, r.version) for r in jobs.list_versions(spark, root).collect()}
    assert len(docs) == 5 * len(versions)
    for path, content in docs.items():
        doc = yaml.safe_load(content)
        assert list(doc) == ["distribution", "version", "repository", "component_type", "components"]
        assert path == f"{doc['distribution']}/{doc['version']}/{doc['component_type']}.yaml"
        names = [c["name"] for c in doc["components"]]
        paths = [f"{doc['component_type']}/{c['subtype']}/{c['name']}" if "subtype" in c
                 else f"{doc['component_type']}/{c['name']}" for c in doc["components"]]
        assert paths == sorted(paths, key=lambda p: p.encode())
        assert len(names) == len(paths)


def test_round_trip_through_files(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    for r in jobs.export_inventory_yaml(spark, root).collect():
        target = tmp_path / r.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(r.content, encoding="utf-8")
    # one version's receiver file is missing: its receivers are simply absent
    missing = sorted(tmp_path.glob("*/*/receiver.yaml"))[0]
    missing.unlink()
    dist, version = missing.parent.parent.name, missing.parent.name
    key = ["distribution", "version", "repository", "component_type", "subtype", "name", "has_metadata"]
    back = jobs.import_inventory_files(spark, str(tmp_path))
    assert back.where("error is not null").count() == 0
    got = sorted((tuple(r[c] for c in key) for r in back.collect()), key=repr)
    expected = sorted((tuple(r[c] for c in key) for r in jobs.scan_inventory(spark, root).collect()
                       if not (r.distribution == dist and r.version == version and r.component_type == "receiver")),
                      key=repr)
    assert got == expected


def _with_components(count: int) -> str:
    """A document with ``count`` components, some of them sharing their metadata by an alias."""
    shared = {"type": "t", "attributes": {"a": {"description": "d" * 20_000}}}
    components = [{"name": f"c{i}", "metadata": shared if i % 2 else {"display_name": "n" * 20_000}} for i in range(count)]
    return yaml.safe_dump({"repository": "r", "component_type": "receiver", "components": components})
