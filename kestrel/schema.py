"""Typed schema of a decoded component manifest.

Manifests are free-form YAML. The catalog keeps six top-level keys in one
explicit, nullable Spark type and never infers a schema; the whole decoded
document is kept beside it as JSON so nothing that does not fit is lost.
"""

from __future__ import annotations

INSTRUMENT_DDL = (
    "struct<value_type: string, input_type: string, monotonic: boolean,"
    " aggregation_temporality: string>"
)

ATTRIBUTE_DDL = (
    "struct<description: string, type: string, name_override: string, enum: array<string>>"
)

METRIC_DDL = (
    "struct<description: string, unit: string, enabled: boolean,"
    f" sum: {INSTRUMENT_DDL}, gauge: {INSTRUMENT_DDL}, histogram: {INSTRUMENT_DDL},"
    " attributes: array<string>, stability: string>"
)

STATUS_DDL = (
    "struct<class: string, stability: map<string, array<string>>,"
    " distributions: array<string>,"
    " codeowners: struct<active: array<string>, emeritus: array<string>, seeking_new: boolean>,"
    " unsupported_platforms: array<string>>"
)

METADATA_DDL = (
    "struct<type: string, display_name: string,"
    f" status: {STATUS_DDL},"
    f" attributes: map<string, {ATTRIBUTE_DDL}>,"
    f" metrics: map<string, {METRIC_DDL}>,"
    f" resource_attributes: map<string, {ATTRIBUTE_DDL}>>"
)

# Columns of one component row of an inventory.
INVENTORY_KEY = ["distribution", "version", "component_type", "subtype", "name"]
