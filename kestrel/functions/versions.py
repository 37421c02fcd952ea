"""Column expressions for version labels.

A label is valid when, after removing every leading ``v`` and one trailing
``-SNAPSHOT``, exactly three dot-separated runs of digits remain. Versions order
numerically by major, minor and patch, and a snapshot sorts just before the
release with the same numbers. The order key is a struct whose natural Spark
ordering is exactly that order, so ``max``, ``min``, ``orderBy`` and window
frames can use it directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_SUFFIX = "-SNAPSHOT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_version(label: Column | str) -> Column:
    """Parse a label into ``struct<major, minor, patch, is_snapshot, label, key>``.

    Returns null for labels that are not versions. ``label`` in the result is the
    canonical form ``v{major}.{minor}.{patch}[-SNAPSHOT]`` and ``key`` the order
    key ``struct<major, minor, patch, is_release>``.
    """
    raw = _col(label)
    stripped = F.regexp_replace(raw, r"^v+", "")
    is_snapshot = stripped.endswith(SNAPSHOT_SUFFIX)
    core = F.regexp_replace(stripped, r"-SNAPSHOT\z", "")
    shaped = core.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\z")
    parts = F.split(core, r"\.")
    major = F.try_element_at(parts, F.lit(1)).try_cast("bigint")
    minor = F.try_element_at(parts, F.lit(2)).try_cast("bigint")
    patch = F.try_element_at(parts, F.lit(3)).try_cast("bigint")
    valid = shaped & major.isNotNull() & minor.isNotNull() & patch.isNotNull()
    canonical = F.concat(
        F.lit("v"), major.cast("string"), F.lit("."), minor.cast("string"), F.lit("."),
        patch.cast("string"), F.when(is_snapshot, F.lit(SNAPSHOT_SUFFIX)).otherwise(F.lit("")),
    )
    return F.when(
        valid,
        F.struct(
            major.alias("major"),
            minor.alias("minor"),
            patch.alias("patch"),
            is_snapshot.alias("is_snapshot"),
            canonical.alias("label"),
            version_key(major, minor, patch, is_snapshot).alias("key"),
        ),
    )


def version_key(major: Column, minor: Column, patch: Column, is_snapshot: Column) -> Column:
    """Order key of a version: snapshots sort before the release they precede."""
    return F.struct(
        major.alias("major"), minor.alias("minor"), patch.alias("patch"),
        (~is_snapshot).alias("is_release"),
    )


def canonical_label(label: Column | str) -> Column:
    """The canonical label of a version, or null when it does not parse."""
    return parse_version(label).getField("label")


def snapshot_label_after(major: Column, minor: Column, patch: Column) -> Column:
    """Label of the snapshot that follows a release: patch plus one."""
    return F.concat(
        F.lit("v"), major.cast("string"), F.lit("."), minor.cast("string"), F.lit("."),
        (patch + F.lit(1)).cast("string"), F.lit(SNAPSHOT_SUFFIX),
    )
