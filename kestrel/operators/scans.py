"""From file listings to discovered components.

``tree_files`` holds one row per listed file of one scan of one source tree.
Everything here is a projection followed by one partially aggregated
``groupBy``, so a directory holding a large share of all files (a hot key) is
reduced map-side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import (
    DEFAULT_CONFIG,
    EXCLUDED_NAMES,
    EXCLUDED_PREFIXES,
    EXCLUDED_SUFFIXES,
    EXCLUDED_TOP_LEVEL,
    CatalogConfig,
)
from kestrel.functions.versions import parse_version


def scan_summaries(tree_files: DataFrame) -> DataFrame:
    """One row per scan: ``scan_id, distribution, version, scan_time, files``.

    Partially aggregated map-side, so a scan's rows never meet in one task.
    """
    return tree_files.groupBy("scan_id", "distribution", "version").agg(
        F.max("listed_at").alias("scan_time"), F.count(F.lit(1)).alias("files"))


def choose_current(summaries: DataFrame) -> DataFrame:
    """The counting scan per tree and canonical version, from ``scan_summaries`` rows.

    The latest scan wins and ties go to the larger ``scan_id``. Labels that do
    not parse are left out. Returns ``distribution, version, scan_id, scans,
    files, is_snapshot, version_key``.
    """
    per_scan = (
        summaries.withColumn("parsed", parse_version("version"))
        .where(F.col("parsed").isNotNull())
        .select(
            "scan_id", "distribution", "scan_time", "files",
            F.col("parsed.label").alias("version"),
            F.col("parsed.is_snapshot").alias("is_snapshot"),
            F.col("parsed.key").alias("version_key"),
        )
    )
    checkout = Window.partitionBy("distribution", "version")
    latest_first = checkout.orderBy(F.desc("scan_time"), F.desc("scan_id"))
    return (
        per_scan.withColumn("scans", F.count(F.lit(1)).over(checkout))
        .withColumn("pick", F.row_number().over(latest_first))
        .where(F.col("pick") == 1)
        .select("distribution", "version", "scan_id", "scans", "files", "is_snapshot", "version_key")
    )


def current_scans(tree_files: DataFrame) -> DataFrame:
    """The scan that counts for every tree and canonical version.

    A scan's time is its latest ``listed_at``; the latest scan wins and ties go
    to the larger ``scan_id``. Returns ``distribution, version, scan_id, scans,
    files`` plus ``is_snapshot`` and the order key ``version_key``.
    """
    return choose_current(scan_summaries(tree_files))


def scan_trees(tree_files: DataFrame, config: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Candidate directories ``T/X`` and ``T/S/X`` of every scan.

    ``has_go`` tells whether a direct child is ``go.mod`` or ends in ``.go``;
    ``has_manifest`` whether ``metadata.yaml`` is a direct child.
    """
    parts = F.split(F.col("path"), "/", -1)
    depth = F.size(parts)
    kind = parts.getItem(0)
    second = parts.getItem(1)
    leaf = F.element_at(parts, -1)
    is_go = (leaf == "go.mod") | leaf.endswith(".go")
    is_manifest = leaf == "metadata.yaml"

    def candidate(directory: Column, level: int, direct: Column, present: Column) -> Column:
        return F.when(
            present,
            F.struct(
                directory.alias("directory"),
                F.lit(level).alias("depth"),
                (direct & is_go).alias("go"),
                (direct & is_manifest).alias("manifest"),
            ),
        )

    top = candidate(F.concat_ws("/", kind, second), 1, depth == 3, depth >= 3)
    nested = candidate(
        F.concat_ws("/", kind, second, parts.getItem(2)), 2, depth == 4,
        (depth >= 4) & second.isin(*config.subtypes),
    )
    return (
        tree_files.select("scan_id", "path")
        .withColumn("parts", parts)
        .where(F.col("parts").getItem(0).isin(*config.component_types))
        .select(
            "scan_id",
            F.col("parts").getItem(0).alias("component_type"),
            F.explode(F.filter(F.array(top, nested), lambda c: c.isNotNull())).alias("c"),
        )
        .groupBy("scan_id", F.col("c.directory").alias("directory"), "component_type",
                 F.col("c.depth").alias("depth"))
        .agg(F.bool_or("c.go").alias("has_go"), F.bool_or("c.manifest").alias("has_manifest"))
        .select("scan_id", "directory", "component_type", F.col("depth").cast("int").alias("depth"),
                "has_go", "has_manifest")
    )


def _name_allowed(name: Column) -> Column:
    rejected = name.isin(*EXCLUDED_NAMES)
    for prefix in EXCLUDED_PREFIXES:
        rejected = rejected | name.startswith(prefix)
    for suffix in EXCLUDED_SUFFIXES:
        rejected = rejected | name.endswith(suffix)
    return ~rejected


def discover_components(candidates: DataFrame, config: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top-level components: depth-1 candidates with Go code and an allowed name."""
    name = F.element_at(F.split("directory", "/", -1), 2)
    return (
        candidates.where((F.col("depth") == 1) & F.col("has_go"))
        .withColumn("name", name)
        .where(_name_allowed(F.col("name")))
        .where(~F.col("name").isin(*EXCLUDED_TOP_LEVEL, *config.subtypes))
        .select("scan_id", "component_type", "name", "directory")
    )


def discover_nested(candidates: DataFrame) -> DataFrame:
    """Components one level down, inside a subtype directory, labelled with it."""
    parts = F.split("directory", "/", -1)
    return (
        candidates.where((F.col("depth") == 2) & F.col("has_go"))
        .withColumn("subtype", F.element_at(parts, 2))
        .withColumn("name", F.element_at(parts, 3))
        .where(_name_allowed(F.col("name")))
        .select("scan_id", "component_type", "subtype", "name", "directory")
    )


def components_of(candidates: DataFrame, config: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both kinds of component from ``scan_trees`` rows, ``subtype`` null at the top level.

    One pass over the candidates applies the rules of ``discover_components``
    and ``discover_nested`` together.
    """
    parts = F.split("directory", "/", -1)
    nested = F.col("depth") == 2
    name = F.when(nested, F.element_at(parts, 3)).otherwise(F.element_at(parts, 2))
    return (
        candidates
        .where(F.col("has_go"))
        .select(
            "scan_id", "component_type",
            F.when(nested, F.element_at(parts, 2)).alias("subtype"),
            name.alias("name"),
            "directory", "depth",
        )
        .where(_name_allowed(F.col("name")))
        .where(nested | ~F.col("name").isin(*EXCLUDED_TOP_LEVEL, *config.subtypes))
        .drop("depth")
    )


def discovered(tree_files: DataFrame, config: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both kinds of component of every scan; the listing is aggregated only once."""
    return components_of(scan_trees(tree_files, config), config)
