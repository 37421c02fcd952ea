"""Merging the core and contrib inventories of each target version.

For every target, each tree is resolved to a stored version and the two
inventories are merged on ``(component_type, name)``. Precedence lives in
expressions, not in join order: both trees' rows of a target are gathered by
one shuffle on ``(target_version, component_type, name)``, a window numbers the
repeats of a name within a tree in stored order, and one aggregation on the same
keys (no further shuffle) decides the merged record.

Rules:
- A name in one tree only keeps its row; ``source_repo`` says which tree.
- A name in both keeps core's subtype and metadata with ``source_repo = core``;
  contrib's metadata is used whole only when core has none.
- Distributions of a name in both trees (or repeated in contrib) are the sorted,
  distinct union, empty when none are listed. A single row keeps its own.
- Repeated names: the last core row wins; for contrib the first row wins,
  its metadata is the first one present in path order, and the distributions
  of all its rows are unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.inventory import drop_experimental

MERGE_KEY = ["target_version", "component_type", "name"]


def inventory_sides(inventory: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Inventory rows of each target's resolved versions, experimental names dropped.

    Targets where a tree resolves to no stored release give no rows. Of the
    metadata only the status goes on: no merged report reads attributes or
    metrics, and a version's rows are repeated for every target it serves.
    """
    complete = (
        resolutions.groupBy("target_version")
        .agg(F.bool_and(F.col("resolved_version").isNotNull()).alias("complete"))
        .where("complete")
        .select("target_version")
    )
    chosen = resolutions.join(complete, "target_version", "left_semi").select(
        "target_version", "distribution", F.col("resolved_version").alias("version"))
    slim = drop_experimental(inventory).select(
        "distribution", "version", "component_type", "subtype", "name", "directory",
        F.when(F.col("metadata").isNotNull(), F.struct(F.col("metadata.status").alias("status"))).alias("metadata"))
    return slim.join(chosen, ["distribution", "version"])


def merge_sides(sides: DataFrame) -> DataFrame:
    """Merge the rows of both trees per ``(target_version, component_type, name)``.

    ``sides`` has ``target_version, distribution, component_type, subtype, name,
    directory, metadata``. Returns ``target_version, component_type, name,
    subtype, source_repo, has_metadata, distributions, metadata``.
    """
    is_core = F.col("distribution") == "core"
    is_contrib = F.col("distribution") == "contrib"
    in_stored_order = Window.partitionBy(*MERGE_KEY, "distribution").orderBy("directory")
    last_first = Window.partitionBy(*MERGE_KEY, "distribution").orderBy(F.desc("directory"))
    record = F.struct("subtype", "metadata")
    dists = F.coalesce(F.col("metadata.status.distributions"), F.array().cast("array<string>"))
    grouped = (
        sides.where(is_core | is_contrib)
        .withColumn("nth", F.row_number().over(in_stored_order))
        .withColumn("nth_last", F.row_number().over(last_first))
        .groupBy(*MERGE_KEY)
        .agg(
            F.first(F.when(is_core & (F.col("nth_last") == 1), record), ignorenulls=True).alias("core"),
            F.first(F.when(is_contrib & (F.col("nth") == 1), record), ignorenulls=True).alias("contrib"),
            F.min_by(F.col("metadata"), F.when(is_contrib & F.col("metadata").isNotNull(), F.col("directory")))
            .alias("contrib_metadata"),
            F.count_if(is_core).alias("core_rows"),
            F.count_if(is_contrib).alias("contrib_rows"),
            F.flatten(F.collect_list(F.when(is_contrib, dists))).alias("contrib_dists"),
            F.first(F.when(is_core & (F.col("nth_last") == 1), dists), ignorenulls=True).alias("core_dists"),
        )
    )
    has_core = F.col("core_rows") > 0
    unioned = (has_core & (F.col("contrib_rows") > 0)) | (F.col("contrib_rows") > 1)
    metadata = F.when(has_core, F.coalesce(F.col("core.metadata"), F.col("contrib_metadata"))).otherwise(
        F.col("contrib_metadata"))
    union_dists = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(F.col("core_dists"), F.array().cast("array<string>")), F.col("contrib_dists"))))
    single = F.when(has_core, F.col("core.metadata")).otherwise(F.col("contrib.metadata"))
    distributions = F.when(unioned, union_dists).otherwise(
        F.sort_array(single.getField("status").getField("distributions")))
    return grouped.select(
        *MERGE_KEY,
        F.when(has_core, F.col("core.subtype")).otherwise(F.col("contrib.subtype")).alias("subtype"),
        F.when(has_core, F.lit("core")).otherwise(F.lit("contrib")).alias("source_repo"),
        metadata.isNotNull().alias("has_metadata"),
        distributions.alias("distributions"),
        metadata.alias("metadata"),
    )


def merge_inventories(inventory: DataFrame, resolutions: DataFrame) -> DataFrame:
    """The merged catalog of every target in ``resolutions``."""
    return merge_sides(inventory_sides(inventory, resolutions))
