"""Merging the two trees and diffing merged catalogs."""

from __future__ import annotations
from kestrel.operators import merge as mrg
from tests.helpers import inventory, metadata, resolutions


def _merged(spark, rows, targets=("v1.0.0",)):
    inv = inventory(spark, rows)
    res = resolutions(spark, [(t, d, t) for t in targets for d in ("core", "contrib")])
    return mrg.merge_inventories(inv, res)


def test_merge_rules(spark):
    rows = [
        ("core", "v1.0.0", "receiver", None, "both", metadata({"beta": ["traces"]}, ["core", "k8s"])),
        ("contrib", "v1.0.0", "receiver", "storage", "both", metadata({"alpha": ["traces"]}, ["contrib", "core"])),
        ("core", "v1.0.0", "exporter", None, "coreonly", metadata(distributions=["otlp", "core"])),
        ("contrib", "v1.0.0", "exporter", None, "contribonly", None),
        ("core", "v1.0.0", "processor", None, "bare", None),
        ("contrib", "v1.0.0", "processor", None, "bare", metadata({"stable": ["logs"]})),
        ("core", "v1.0.0", "extension", None, "nolists", None),
        ("contrib", "v1.0.0", "extension", None, "nolists", None),
        ("contrib", "v1.0.0", "receiver", None, "xreceiver", metadata()),
        ("contrib", "v1.0.0", "exporter", None, "xreceiver", metadata()),
    ]
    merged = {(r.component_type, r.name): r for r in _merged(spark, rows).collect()}
    both = merged[("receiver", "both")]
    assert (both.source_repo, both.subtype, both.distributions) == ("core", None, ["contrib", "core", "k8s"])
    assert both.metadata.status.stability == {"beta": ["traces"]}
    assert merged[("exporter", "coreonly")].distributions == ["core", "otlp"]
    only = merged[("exporter", "contribonly")]
    assert (only.source_repo, only.has_metadata, only.distributions) == ("contrib", False, None)
    bare = merged[("processor", "bare")]
    assert (bare.source_repo, bare.has_metadata) == ("core", True)
    assert bare.metadata.status.stability == {"stable": ["logs"]}
    assert merged[("extension", "nolists")].distributions == []
    # exactly x + type is dropped; another type keeps the name
    assert ("receiver", "xreceiver") not in merged
    assert ("exporter", "xreceiver") in merged


def test_target_without_release_gives_no_rows(spark):
    inv = inventory(spark, [("core", "v1.0.0", "receiver", None, "a", None)])
    res = resolutions(spark, [("v1.0.0", "core", "v1.0.0"), ("v1.0.0", "contrib", None)])
    assert mrg.merge_inventories(inv, res).count() == 0
