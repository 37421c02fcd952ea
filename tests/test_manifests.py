"""Manifest decoding: what is kept, what makes a manifest unusable, and how lists are ordered."""

from __future__ import annotations

import json

import pyarrow as pa

from kestrel.operators import manifests as man

# A manifest made up for the test.
GOOD = """\
type: kavo
display_name: Kavo receiver
status:
  class: receiver
  stability:
    beta: [traces, logs]
    alpha: [metrics]
  distributions: [contrib, core]
  codeowners:
    active: [zed, amy]
  unsupported_platforms: ['windows ', Darwin]
attributes:
  mode:
    description: How it runs
    type: string
    enum: ['on', 'off', auto]
metrics:
  kavo.calls:
    description: "Calls made \u00e9t\u00e9"
    unit: '1'
    enabled: true
    sum:
      value_type: int
      monotonic: true
      aggregation_temporality: cumulative
    attributes: [zone, app]
    stability:
      level: development
extra_key: dropped
"""


def test_usable_manifest_keeps_six_keys():
    reason, error, kept, full = man.decode_manifest(GOOD)
    assert reason is None and error is None
    kept = json.loads(kept)
    assert set(kept) == {"type", "display_name", "status", "attributes", "metrics"}
    assert "extra_key" in json.loads(full)
    # a quoted 'on' stays text
    assert kept["attributes"]["mode"]["enum"] == ["on", "off", "auto"]
    # metric stability given as a mapping is kept as its JSON text
    assert json.loads(kept["metrics"]["kavo.calls"]["stability"]) == {"level": "development"}


def test_crlf_equals_lf():
    assert man.decode_manifest(GOOD.replace("\n", "\r\n")) == man.decode_manifest(GOOD)


def test_unusable_reasons():
    # Broken manifests made up for the test.
    cases = {
        None: "null",
        "": "blank",
        "  \n# only a comment\n": "blank",
        "status: [unclosed\n": "malformed",
        "- a\n- b\n": "not_mapping",
        "owner: someone\n": "no_kept_keys",
        "type: x\nstatus: null\n": "null_status",
        "type: x\nstatus:\n  stability: null\n": "null_stability",
        "type: x\nstatus:\n  distributions: [core, 1]\n": "other",
        "type: x\nattributes:\n  a:\n    enum: [b, null]\n": "other",
        "type: x\nstatus:\n  stability:\n    1: [a]\n    beta: [b]\n": "other",
        "type: x\nattributes: [a, b]\n": "other",
    }
    for text, reason in cases.items():
        got, error, kept, _ = man.decode_manifest(text)
        assert got == reason, text
        assert error is not None and kept is None


def test_instrument_named_by_present_key(spark):
    text = "type: x\nmetrics:\n  a:\n    histogram:\n  b:\n    gauge: 3\n    sum: null\n  c:\n    unit: ms\n"
    decoded = man.decode_manifests(spark.createDataFrame([(1, text)], "manifest_id long, content string"))
    got = {r.metric: r.instrument for r in man.normalize_metrics(decoded).collect()}
    assert got == {"a": "histogram", "b": "sum", "c": None}


def test_blank_document_has_no_json():
    assert man.decode_manifest("# nothing\n")[3] is None


def test_decoded_document_is_kept_even_when_unusable():
    _, _, kept, full = man.decode_manifest("type: x\nstatus: null\n")
    assert kept is None
    assert json.loads(full) == {"type": "x", "status": None}


def test_normalized_lists(spark):
    rows = spark.createDataFrame([(1, GOOD), (2, "owner: nobody\n"), (3, None)], "manifest_id long, content string")
    decoded = man.decode_manifests(rows)
    status = {r.manifest_id: r for r in man.normalize_status(decoded).collect()}
    assert set(status) == {1}
    s = status[1]
    assert s["class"] == "receiver"
    assert s.stability == {"alpha": ["metrics"], "beta": ["logs", "traces"]}
    assert s.distributions == ["contrib", "core"]
    assert s.unsupported_platforms == ["Darwin", "windows "]
    assert s.active_owners == ["zed", "amy"]
    metric = man.normalize_metrics(decoded).collect()[0]
    assert (metric.instrument, metric.value_type, metric.monotonic) == ("sum", "int", True)
    assert metric.attributes == ["app", "zone"]
    assert metric.unit == "1"
    attribute = man.normalize_attributes(decoded).collect()[0]
    assert (attribute.kind, attribute.attribute, attribute.enum) == ("attribute", "mode", ["auto", "off", "on"])
    flags = {r.manifest_id: (r.has_metadata, r.reason) for r in decoded.collect()}
    assert flags == {1: (True, None), 2: (False, "no_kept_keys"), 3: (False, "null")}


def test_large_batches_are_decoded_in_parts():
    text = "type: t\ndisplay_name: " + "n" * 99_000
    batch = pa.RecordBatch.from_pydict({"manifest_id": list(range(60)), "content": [*[text] * 58, None, "type: t"]})
    parts = list(man._decoder(("manifest_id",))(iter([batch])))
    assert [i for part in parts for i in part.column("manifest_id").to_pylist()] == list(range(60))
    assert [r for part in parts for r in part.column("reason").to_pylist()] == [*[None] * 58, "null", None]
    assert max(part.num_rows for part in parts) <= 12
