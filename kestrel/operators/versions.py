"""Version catalogs, listings and the as-of resolution of target versions.

Version tables are tiny next to the file listings (one row per tag or stored
version), but nothing here assumes it: resolution is an equi-join plus a
running ``last(..., ignorenulls)`` window over the union of targets and stored
releases, never a pairing of every target with every version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import DISTRIBUTIONS
from kestrel.functions.versions import parse_version, snapshot_label_after


def version_catalog(repo_tags: DataFrame) -> DataFrame:
    """Tags that are versions, with canonical label, parts, snapshot flag and dense rank."""
    parsed = (
        repo_tags.select("tag_id", "distribution", "tag", "tagged_at", parse_version("tag").alias("v"))
        .where(F.col("v").isNotNull())
    )
    order = Window.partitionBy("distribution").orderBy("v.key")
    return parsed.select(
        "tag_id", "distribution",
        F.col("v.label").alias("label"),
        F.col("v.major").alias("major"),
        F.col("v.minor").alias("minor"),
        F.col("v.patch").alias("patch"),
        F.col("v.is_snapshot").alias("is_snapshot"),
        F.dense_rank().over(order).cast("bigint").alias("rank"),
        F.col("v.key").alias("version_key"),
        "tagged_at",
    )


def latest_release(repo_tags: DataFrame) -> DataFrame:
    """Per distribution in ``repo_tags``, its highest release (null when it has none)."""
    catalog = version_catalog(repo_tags)
    release = F.when(~F.col("is_snapshot"), F.struct("version_key", "label", "major", "minor", "patch"))
    best = catalog.groupBy("distribution").agg(F.max(release).alias("best"))
    return (
        repo_tags.select("distribution").distinct()
        .join(best, "distribution", "left")
        .select(
            "distribution",
            F.col("best.label").alias("version"),
            F.col("best.major").alias("major"),
            F.col("best.minor").alias("minor"),
            F.col("best.patch").alias("patch"),
            F.col("best.version_key").alias("version_key"),
        )
    )


def next_snapshot(repo_tags: DataFrame) -> DataFrame:
    """Per distribution, the label of the next main-branch snapshot: latest release, patch + 1."""
    latest = latest_release(repo_tags)
    return latest.select(
        "distribution",
        F.coalesce(
            snapshot_label_after(F.col("major"), F.col("minor"), F.col("patch")),
            F.lit("v0.0.1-SNAPSHOT"),
        ).alias("version"),
    )


def list_versions(stored: DataFrame) -> DataFrame:
    """Stored versions, newest first per distribution, with their position."""
    newest_first = Window.partitionBy("distribution").orderBy(F.desc("version_key"))
    return stored.select(
        "distribution", "version", "is_snapshot",
        F.row_number().over(newest_first).cast("bigint").alias("position"),
    )


def filter_versions(stored: DataFrame, kind: str) -> DataFrame:
    """Only releases (``kind='release'``) or only snapshots (``kind='snapshot'``)."""
    if kind not in ("release", "snapshot"):
        raise ValueError(f"kind must be release or snapshot, not {kind!r}")
    wanted = F.col("is_snapshot") if kind == "snapshot" else ~F.col("is_snapshot")
    return stored.where(wanted).select(F.lit(kind).alias("kind"), "distribution", "version")


def release_pairs(stored: DataFrame) -> DataFrame:
    """Each stored release with the stored release just before it in the same tree."""
    releases = stored.where(~F.col("is_snapshot"))
    order = Window.partitionBy("distribution").orderBy("version_key")
    return (
        releases.select(
            "distribution",
            F.lag("version").over(order).alias("old_version"),
            F.col("version").alias("new_version"),
            F.lag("version_key").over(order).alias("old_key"),
            F.col("version_key").alias("new_key"),
        )
        .where(F.col("old_version").isNotNull())
    )


def resolve_versions(targets: DataFrame, stored: DataFrame,
                     distributions: tuple[str, ...] = DISTRIBUTIONS) -> DataFrame:
    """Map target versions to the stored version each tree should use.

    ``targets`` has ``target_version`` (a canonical label) and ``target_key``.
    The first rule that applies wins: the target itself when stored (even a
    snapshot); ``no_release`` (null) when the tree stores no release; the newest
    stored release not newer than the target; the oldest stored release.
    Returns ``target_version, distribution, resolved_version, mismatch, status``
    and the resolved order key.
    """
    wanted = (
        targets.select("target_version", "target_key").distinct()
        .select("target_version", "target_key",
                F.explode(F.array(*[F.lit(d) for d in distributions])).alias("distribution"))
    )
    exact = stored.select(
        "distribution", F.col("version").alias("target_version"), F.lit(True).alias("is_stored"))
    releases = stored.where(~F.col("is_snapshot"))
    bounds = releases.groupBy("distribution").agg(F.min(F.struct("version_key", "version")).alias("oldest"))
    # Targets and releases in one ordered stream per tree: the last release seen
    # at a target's position is the newest release not newer than it.
    stream = wanted.select(
        "distribution", F.col("target_key").alias("k"), F.lit(1).alias("is_target"),
        "target_version", F.lit(None).cast("string").alias("release"),
        F.col("target_key").alias("release_key"),
    ).unionByName(releases.select(
        "distribution", F.col("version_key").alias("k"), F.lit(0).alias("is_target"),
        F.lit(None).cast("string").alias("target_version"), F.col("version").alias("release"),
        F.col("version_key").alias("release_key"),
    ))
    running = Window.partitionBy("distribution").orderBy("k", "is_target").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    not_newer = (
        stream.withColumn("found", F.last(F.when(F.col("is_target") == 0, F.struct("release_key", "release")),
                                          ignorenulls=True).over(running))
        .where(F.col("is_target") == 1)
        .select("distribution", "target_version", F.col("found.release").alias("not_newer"),
                F.col("found.release_key").alias("not_newer_key"))
    )
    joined = (
        wanted.join(exact, ["distribution", "target_version"], "left")
        .join(bounds, "distribution", "left")
        .join(not_newer, ["distribution", "target_version"], "left")
    )
    status = (
        F.when(F.col("is_stored"), F.lit("exact"))
        .when(F.col("oldest").isNull(), F.lit("no_release"))
        .when(F.col("not_newer").isNotNull(), F.lit("not_newer"))
        .otherwise(F.lit("oldest"))
    )
    resolved = (
        F.when(F.col("is_stored"), F.col("target_version"))
        .when(F.col("oldest").isNull(), F.lit(None))
        .otherwise(F.coalesce("not_newer", "oldest.version"))
    )
    return joined.select(
        "target_version", "distribution",
        resolved.alias("resolved_version"),
        (~resolved.eqNullSafe(F.col("target_version"))).alias("mismatch"),
        status.alias("status"),
    )


def publish_targets(run_requests: DataFrame, repo_tags: DataFrame) -> DataFrame:
    """Target version of every publish request; a null version means the latest contrib release.

    Returns ``request_id, docs_root, raw_version, target_version, target_key``;
    ``target_version`` is null when the requested text is not a version.
    """
    default = latest_release(repo_tags).where(F.col("distribution") == "contrib").select(
        F.col("distribution").alias("default_tree"), F.col("version").alias("default_version"))
    publish = run_requests.where(F.col("mode") == "publish").select(
        "request_id", "docs_root", F.col("version").alias("raw_version"),
        F.lit("contrib").alias("default_tree"))
    with_default = publish.join(default, "default_tree", "left")
    label = F.coalesce(F.col("raw_version"), F.col("default_version"))
    parsed = parse_version(label)
    return with_default.select(
        "request_id", "docs_root", "raw_version",
        parsed.getField("label").alias("target_version"),
        parsed.getField("key").alias("target_key"),
    )


def pending_versions(run_requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Specific-version requests whose version is not stored yet, or all of them when forced."""
    parsed = parse_version(F.col("version"))
    requests = (
        run_requests.where((F.col("mode") == "specific") & F.col("distribution").isNotNull())
        .select("request_id", "distribution", parsed.getField("label").alias("label"),
                F.coalesce(F.col("force"), F.lit(False)).alias("force"))
        .where(F.col("label").isNotNull())
    )
    present = stored.select("distribution", F.col("version").alias("label"), F.lit(True).alias("is_stored"))
    return (
        requests.join(present, ["distribution", "label"], "left")
        .where(F.col("force") | F.col("is_stored").isNull())
        .select("request_id", "distribution", F.col("label").alias("version"), "force")
    )


def unscanned_releases(repo_tags: DataFrame, stored: DataFrame) -> DataFrame:
    """Releases that have tags but no listing, with the earliest tag time."""
    releases = version_catalog(repo_tags).where(~F.col("is_snapshot"))
    return (
        releases.join(
            stored.select("distribution", F.col("version").alias("label")), ["distribution", "label"], "left_anti")
        .groupBy("distribution", F.col("label").alias("version"))
        .agg(F.min("tagged_at").alias("tagged_at"))
    )
