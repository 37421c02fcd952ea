"""The component inventory: one row per component of each tree and version.

``scan_inventory`` is the catalog every other operator starts from. It keeps,
for each distribution and canonical version, the components discovered in the
scan that counts (the latest listing of that checkout), each paired with its
decoded manifest. Row-local operators over it (``drop_experimental``,
``flag_unmaintained``, ``signal_stability`` ...) use higher-order functions on
the typed metadata and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.config import DEFAULT_CONFIG, CatalogConfig
from kestrel.operators.manifests import decode_manifests
from kestrel.functions.versions import parse_version
from kestrel.operators.scans import current_scans, discovered

MANIFEST_NAME = "metadata.yaml"


def attach_metadata(components: DataFrame, manifest_docs: DataFrame) -> DataFrame:
    """Pair components with the manifest ``{directory}/metadata.yaml`` of the same scan.

    Manifests are decoded first, where they lie, so their text is moved once and
    by size alone. What meets the components is the decoded rows, and of these
    only the columns that the caller goes on to use.
    """
    keyed = components.withColumn("manifest_path", F.concat("directory", F.lit("/" + MANIFEST_NAME)))
    decoded = decode_manifests(
        manifest_docs.where(F.col("path").endswith("/" + MANIFEST_NAME)).withColumnRenamed("path", "manifest_path"),
        ("manifest_id", "scan_id", "manifest_path"))
    return keyed.join(decoded, ["scan_id", "manifest_path"], "left").drop("manifest_path").withColumn(
        "has_metadata", F.coalesce("has_metadata", F.lit(False)))


def current_components(components: DataFrame, scans: DataFrame) -> DataFrame:
    """Discovered components of the counting scans, labelled with tree and version.

    ``components`` are rows of ``discovered`` (any scans); ``scans`` are rows
    of ``current_scans``. No manifest is read, so name-only reports stay free
    of the Python decoding step.
    """
    chosen = scans.select("distribution", "version", "scan_id", "is_snapshot")
    return components.join(chosen, "scan_id").withColumn(
        "version_key", parse_version(F.col("version")).getField("key"))


def scan_inventory(tree_files: DataFrame, manifest_docs: DataFrame,
                   config: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Components of every distribution and version, from the scan that counts.

    Returns ``distribution, version, is_snapshot, version_key, scan_id,
    repository, component_type, subtype, name, directory, manifest_id,
    has_metadata, reason, metadata, manifest_json``. ``directory`` is the component's path in
    its tree and orders the rows of one inventory as they are stored.
    """
    components = current_components(discovered(tree_files, config), current_scans(tree_files))
    return with_manifests(components, manifest_docs, config)


def repository_column(config: CatalogConfig) -> Column:
    """Name of the repository that holds a row's ``distribution``."""
    return F.when(F.col("distribution") == "core", F.lit(config.repository_base)).otherwise(
        F.concat(F.lit(config.repository_base + "-"), F.col("distribution")))


def with_manifests(components: DataFrame, manifest_docs: DataFrame,
                   config: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """``current_components`` rows paired with their decoded manifests: the inventory."""
    with_manifest = attach_metadata(components.drop("version_key"), manifest_docs).withColumn(
        "version_key", parse_version(F.col("version")).getField("key"))
    return with_manifest.select(
        "distribution", "version", "is_snapshot", "version_key", "scan_id",
        repository_column(config).alias("repository"),
        "component_type", "subtype", "name", "directory",
        "manifest_id", "has_metadata", "reason", "metadata", "manifest_json",
    )


def is_experimental(name: Column, component_type: Column) -> Column:
    """A name that is exactly ``x`` followed by the component type."""
    return name == F.concat(F.lit("x"), component_type)


def drop_experimental(inventory: DataFrame) -> DataFrame:
    """Drop components named ``x`` + their type; other names starting with x stay."""
    return inventory.where(~is_experimental(F.col("name"), F.col("component_type")))


def filter_subtype(inventory: DataFrame, subtype: str | None) -> DataFrame:
    """Components of one subtype; ``None`` selects the rows without a subtype."""
    return inventory.where(F.col("subtype").eqNullSafe(F.lit(subtype)))


def unmaintained(metadata: Column) -> Column:
    """True when ``status.stability`` has the level ``unmaintained``, whatever it lists."""
    stability = metadata.getField("status").getField("stability")
    return F.coalesce(F.map_contains_key(stability, F.lit("unmaintained")), F.lit(False))


def flag_unmaintained(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn("unmaintained", unmaintained(F.col("metadata")))


def level_of(stability: Column, signal: Column | str) -> Column:
    """The level a signal has in a level-to-signals map: the greatest level listing it."""
    signal_col = F.lit(signal) if isinstance(signal, str) else signal
    levels = F.transform(
        F.filter(F.map_entries(stability), lambda e: F.coalesce(F.array_contains(e["value"], signal_col), F.lit(False))),
        lambda e: e["key"],
    )
    return F.array_max(levels)


def signal_levels(stability: Column) -> Column:
    """``array<struct<signal, level>>``: every listed signal with the level it has."""
    signals = F.array_distinct(F.flatten(F.filter(F.map_values(stability), lambda v: v.isNotNull())))
    return F.transform(signals, lambda s: F.struct(s.alias("signal"), level_of(stability, s).alias("level")))


def signal_stability(inventory: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per component and signal with its level (greatest level wins).

    Row-local: the level-to-signals map is inverted with higher-order functions
    and exploded, so no shuffle is needed.
    """
    keys = keys or ["distribution", "version", "component_type", "subtype", "name"]
    stability = F.col("metadata.status.stability")
    return (
        inventory.where(stability.isNotNull())
        .select(*keys, F.explode(signal_levels(stability)).alias("s"))
        .select(*keys, F.col("s.signal").alias("signal"), F.col("s.level").alias("level"))
    )


def subtype_coverage(inventory: DataFrame) -> DataFrame:
    """Distinct non-empty subtypes per inventory and type, with component counts."""
    return (
        inventory.where(F.col("subtype").isNotNull() & (F.col("subtype") != ""))
        .groupBy("distribution", "version", "component_type", "subtype")
        .agg(F.count(F.lit(1)).alias("components"))
    )


def inventory_counts(inventory: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Components per tree, version and type, with per-version and per-tree subtotals.

    A ``rollup`` gives the three levels in one aggregation. The per-tree
    subtotal also gives ``versions``, the number of stored versions of that
    tree, counted from ``stored_versions`` so that a version without
    components still counts.
    """
    rolled = (
        inventory.rollup("distribution", "version", "component_type")
        .agg(
            F.count(F.lit(1)).alias("components"),
            F.count_if(F.col("has_metadata")).alias("with_metadata"),
            F.grouping_id().alias("level"),
        )
        .where(F.col("level") != 7)
    )
    per_tree = stored_versions.groupBy("distribution").agg(F.count(F.lit(1)).alias("versions"))
    detail = rolled.where(F.col("level") != 3).select(
        "distribution", "version", "component_type", "components", "with_metadata",
        F.lit(None).cast("bigint").alias("versions"))
    totals = (
        rolled.where(F.col("level") == 3).select("distribution", "components", "with_metadata")
        .join(per_tree, "distribution", "full")
        .select(
            "distribution",
            F.lit(None).cast("string").alias("version"),
            F.lit(None).cast("string").alias("component_type"),
            F.coalesce("components", F.lit(0)).alias("components"),
            F.coalesce("with_metadata", F.lit(0)).alias("with_metadata"),
            F.coalesce("versions", F.lit(0)).alias("versions"),
        )
    )
    return detail.unionByName(totals)


def component_vocabulary(inventory: DataFrame) -> DataFrame:
    """Distinct non-empty names over all trees and versions, with how many inventories hold each."""
    return (
        inventory.where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name")
        .agg(F.count_distinct("distribution", "version").alias("inventories"))
    )
