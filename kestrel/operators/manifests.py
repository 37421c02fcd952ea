"""Decoding and normalizing component manifests.

Spark has no YAML reader, so decoding is the one Python step of ingestion: a
``mapInArrow`` that runs PyYAML's safe loader over Arrow batches and returns
JSON text plus a failure reason. Everything after it is built-in Spark:
``from_json`` into the explicit schema of ``kestrel.schema`` and
``sort_array``/``transform_values`` for the normalization rules. A manifest that
cannot be used gives a row with ``parse_error`` and no metadata; it never fails
the task.
"""

from __future__ import annotations

import datetime
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.config import KEPT_MANIFEST_KEYS
from kestrel.schema import METADATA_DDL
from kestrel.session import python_ready

# The decoder runs in Python workers; shipping this module's functions by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODED_FIELDS = StructType([
    StructField("reason", StringType()),
    StructField("parse_error", StringType()),
    StructField("kept_json", StringType()),
    StructField("manifest_json", StringType()),
])

# Bytes of text that a Python step holds in decoded form at once; Arrow batches are larger.
PART_BYTES = 1 << 20

# Reasons a manifest gives no metadata, in the order they are checked.
FAILURE_REASONS = (
    "null",
    "blank",
    "malformed",
    "not_mapping",
    "no_kept_keys",
    "null_status",
    "null_stability",
    "other",
)


class _Unusable(Exception):
    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def _json_default(value: object) -> object:
    if isinstance(value, (datetime.date, datetime.datetime, datetime.time)):
        return value.isoformat()
    if isinstance(value, (set, frozenset, tuple)):
        return list(value)
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    return str(value)


def _plain(value: object) -> object:
    """YAML values as JSON-ready values; mapping keys become text."""
    if isinstance(value, dict):
        return {_key_text(k): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def _key_text(key: object) -> str:
    if isinstance(key, str):
        return key
    if isinstance(key, bool):
        return "true" if key else "false"
    if key is None:
        return "null"
    return str(key)


def _is_blank(text: str) -> bool:
    return all(not line.strip() or line.lstrip().startswith("#") for line in text.split("\n"))


# Places whose values the catalog puts in order; ``*`` stands for every entry of a mapping.
ORDERED = (
    "status.stability", "status.stability.*", "status.distributions", "status.unsupported_platforms",
    "attributes", "attributes.*.enum", "resource_attributes", "resource_attributes.*.enum",
    "metrics", "metrics.*.attributes",
)
# Those of them that hold named entries, and whether an empty value of another kind will do.
NAMED_ENTRIES = {"status.stability": False, "attributes": True, "resource_attributes": True, "metrics": True}
STATUS_FIELDS = ("class", "stability", "distributions", "codeowners", "unsupported_platforms")


def _values_at(value: object, place: list[str]) -> Iterator[object]:
    """What a document has at ``place``: nothing where a mapping on the way lacks the name or is none."""
    if not place:
        yield value
    elif isinstance(value, dict):
        for name in value if place[0] == "*" else [place[0]] if place[0] in value else []:
            yield from _values_at(value[name], place[1:])


def _has_order(value: object) -> bool:
    """Whether the items of a list, or the names of a mapping, can be compared with each other."""
    try:
        return not isinstance(value, (list, dict)) or sorted(value) is not None
    except TypeError:
        return False


def _check_shape(doc: dict) -> None:
    """Raise ``_Unusable`` for a document that the catalog cannot hold.

    A usable document has a status with fields, and an order wherever the catalog
    keeps one. The document must be as it was loaded: once its keys are text, they
    can always be compared.
    """
    for place, reason in (("status", "null_status"), ("status.stability", "null_stability")):
        if None in list(_values_at(doc, place.split("."))):
            raise _Unusable(reason, f"{place} is null")
    status = doc.get("status", {})
    # A text that merely mentions no field is an unused remark, not a failed status.
    if isinstance(status, (bool, int, float)) or isinstance(status, str) and any(map(status.__contains__, STATUS_FIELDS)):
        raise _Unusable("other", "status has no fields")
    for place in ORDERED:
        for value in _values_at(doc, place.split(".")):
            if place in NAMED_ENTRIES and not isinstance(value, dict) and (value or not NAMED_ENTRIES[place]):
                raise _Unusable("other", f"{place} has no named entries")
            if not _has_order(value):
                raise _Unusable("other", f"{place} holds values of kinds that have no common order")


def _typed_view(doc: dict) -> dict:
    """The kept keys, with entries whose shape the typed schema cannot hold set to null.

    Spark nulls a whole map when one value has the wrong shape; clearing only
    that value keeps the rest of the map.
    """
    kept = {k: doc[k] for k in KEPT_MANIFEST_KEYS if k in doc}
    status = kept.get("status")
    if isinstance(status, dict) and isinstance(status.get("stability"), dict):
        status = dict(status)
        status["stability"] = {
            level: (signals if isinstance(signals, list) else None)
            for level, signals in status["stability"].items()
        }
        kept["status"] = status
    for key in ("attributes", "resource_attributes"):
        if key in kept:
            kept[key] = {k: (v if isinstance(v, dict) else None) for k, v in (kept[key] or {}).items()}
    if "metrics" in kept:
        metrics = {}
        for name, metric in (kept["metrics"] or {}).items():
            if isinstance(metric, dict):
                metric = dict(metric)
                for shape in ("sum", "gauge", "histogram"):
                    # A present key of another shape still names the instrument.
                    if shape in metric and not isinstance(metric[shape], dict):
                        metric[shape] = {}
                if "stability" in metric and not isinstance(metric["stability"], str):
                    metric["stability"] = json.dumps(
                        metric["stability"], ensure_ascii=False, default=_json_default)
            else:
                metric = None
            metrics[name] = metric
        kept["metrics"] = metrics
    return kept


def decode_manifest(text: str | None) -> tuple[str | None, str | None, str | None, str | None]:
    """Decode one manifest text into ``(reason, error, kept_json, manifest_json)``.

    ``reason`` is null when the manifest is usable.
    """
    import yaml

    if text is None:
        return "null", "content is null", None, None
    text = text.replace("\r\n", "\n")
    if _is_blank(text):
        # Tested before loading: tabs alone are no valid YAML.
        return "blank", "manifest is empty", None, None
    try:
        doc = yaml.load(text, Loader=getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    except yaml.YAMLError as exc:
        return "malformed", f"invalid YAML: {exc}", None, None
    except Exception as exc:  # a loader failure is a bad manifest, not a failed task
        return "malformed", f"{type(exc).__name__}: {exc}", None, None
    try:
        plain = _plain(doc)
        full = None if doc is None else json.dumps(plain, ensure_ascii=False, default=_json_default)
    except Exception as exc:
        return "other", f"{type(exc).__name__}: {exc}", None, None
    try:
        if not isinstance(doc, dict):
            raise _Unusable("not_mapping", "manifest is not a mapping")
        if not any(k in doc for k in KEPT_MANIFEST_KEYS):
            raise _Unusable("no_kept_keys", "manifest has none of the kept keys")
        _check_shape(doc)
        kept = json.dumps(_typed_view(plain), ensure_ascii=False, default=_json_default)
    except _Unusable as exc:
        return exc.reason, str(exc), None, full
    except Exception as exc:
        return "other", f"{type(exc).__name__}: {exc}", None, full
    return None, None, kept, full


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in parts whose ``content`` has ``PART_BYTES`` at most, or one row."""
    for batch in batches:
        start = size = 0
        for at, length in enumerate(pc.binary_length(batch.column("content")).to_pylist()):
            if at > start and size + (length or 0) > PART_BYTES:
                yield batch.slice(start, at - start)
                start, size = at, 0
            size += length or 0
        yield batch.slice(start)


def _decoder(keep: tuple[str, ...]):
    """A ``mapInArrow`` function decoding ``content`` and passing the ``keep`` columns on untouched."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            decoded = [decode_manifest(text) for text in part.column("content").to_pylist()]
            fields = [pa.array([row[i] for row in decoded], pa.string()) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in keep), *fields],
                names=[*keep, "reason", "parse_error", "kept_json", "manifest_json"])

    return run


def _sorted_map(m: Column) -> Column:
    return F.map_from_entries(F.array_sort(F.map_entries(m)))


def normalized_metadata(kept_json: Column) -> Column:
    """Typed metadata with every list the catalog orders sorted by code point.

    Levels keep their signals sorted, distributions and platforms are sorted,
    owners keep their order, attribute enums and metric attribute lists are
    sorted. Map entries are ordered by key.
    """
    raw = F.from_json(kept_json, METADATA_DDL)
    status = raw.getField("status")
    stability = F.transform_values(status.getField("stability"), lambda _k, v: F.sort_array(v))
    normal_status = F.when(
        status.isNotNull(),
        status.withField("stability", _sorted_map(stability))
        .withField("distributions", F.sort_array(status.getField("distributions")))
        .withField("unsupported_platforms", F.sort_array(status.getField("unsupported_platforms"))),
    )

    def attributes(m: Column) -> Column:
        return _sorted_map(F.transform_values(
            m, lambda _k, a: F.when(a.isNotNull(), a.withField("enum", F.sort_array(a.getField("enum"))))))

    metrics = _sorted_map(F.transform_values(
        raw.getField("metrics"),
        lambda _k, m: F.when(m.isNotNull(), m.withField("attributes", F.sort_array(m.getField("attributes"))))))
    return F.when(
        kept_json.isNotNull(),
        raw.withField("status", normal_status)
        .withField("attributes", attributes(raw.getField("attributes")))
        .withField("metrics", metrics)
        .withField("resource_attributes", attributes(raw.getField("resource_attributes"))),
    )


def decode_manifests(manifests: DataFrame, keep: tuple[str, ...] = ("manifest_id",)) -> DataFrame:
    """Decode the ``content`` column; adds typed ``metadata``.

    Returns the ``keep`` columns (flat types, carried through the Python step)
    and ``has_metadata, reason, parse_error, manifest_json, metadata``. Filter
    ``manifests`` before calling: filters are not pushed through the Python
    step.
    """
    source = manifests.select(*keep, "content")
    schema = StructType([source.schema[c] for c in keep] + list(_DECODED_FIELDS.fields))
    decoded = python_ready(source).mapInArrow(_decoder(tuple(keep)), schema)
    return decoded.select(
        *keep,
        F.col("reason").isNull().alias("has_metadata"),
        "reason",
        "parse_error",
        "manifest_json",
        normalized_metadata(F.col("kept_json")).alias("metadata"),
    )


def ingest_manifests(manifest_docs: DataFrame) -> DataFrame:
    """One row per manifest: usable or not, the error, and the whole document as JSON."""
    return decode_manifests(manifest_docs).select(
        "manifest_id", "has_metadata", "parse_error", "manifest_json", "reason", "metadata")


def manifest_quarantine(decoded: DataFrame) -> DataFrame:
    """Manifests that gave no metadata, with the reason and message."""
    return decoded.where(~F.col("has_metadata")).select("manifest_id", "reason", "parse_error")


def normalize_status(decoded: DataFrame) -> DataFrame:
    """The five status fields of every usable manifest."""
    status = F.col("metadata.status")
    return decoded.where(F.col("has_metadata")).select(
        "manifest_id",
        status.getField("class").alias("class"),
        status.getField("stability").alias("stability"),
        status.getField("distributions").alias("distributions"),
        status.getField("unsupported_platforms").alias("unsupported_platforms"),
        status.getField("codeowners").getField("active").alias("active_owners"),
    )


def normalize_attributes(decoded: DataFrame) -> DataFrame:
    """One row per attribute and resource attribute of every usable manifest."""
    def entries(kind: str, field: str) -> Column:
        listed = F.transform(F.map_entries(F.col(f"metadata.{field}")), lambda e: F.struct(
            F.lit(kind).alias("kind"), e["key"].alias("attribute"), e["value"].alias("a")))
        return F.coalesce(listed, F.array())
    both = decoded.where(F.col("has_metadata")).select("manifest_id", F.inline(F.concat(
        entries("attribute", "attributes"), entries("resource_attribute", "resource_attributes"))))
    return both.select(
        "manifest_id", "kind", "attribute",
        F.col("a.description").alias("description"),
        F.col("a.type").alias("type"),
        F.col("a.name_override").alias("name_override"),
        F.col("a.enum").alias("enum"),
    )


def metric_fields(m: Column) -> Column:
    """The reported fields of one metric, with its instrument shape taken from the block that names it."""
    instrument = (
        F.when(m.getField("sum").isNotNull(), F.lit("sum"))
        .when(m.getField("gauge").isNotNull(), F.lit("gauge"))
        .when(m.getField("histogram").isNotNull(), F.lit("histogram"))
    )
    shape = F.coalesce(m.getField("sum"), m.getField("gauge"), m.getField("histogram"))
    return F.struct(
        *(m.getField(name).alias(name) for name in ("description", "unit", "enabled")),
        instrument.alias("instrument"),
        *(shape.getField(name).alias(name) for name in ("value_type", "monotonic", "aggregation_temporality")),
        *(m.getField(name).alias(name) for name in ("attributes", "stability")),
    )


def normalize_metrics(decoded: DataFrame) -> DataFrame:
    """One row per metric of every usable manifest, with its instrument shape."""
    return (
        decoded.where(F.col("has_metadata"))
        .select("manifest_id", F.explode("metadata.metrics").alias("metric", "m"))
        .select("manifest_id", "metric", metric_fields(F.col("m")).alias("f"))
        .select("manifest_id", "metric", "f.*")
    )
