"""Building blocks shared by the catalog jobs: the inventory and the targets.

A ``Catalog`` wraps the raw tables of one input folder and derives, lazily and
once per instance, the frames most jobs start from. A job that reads one of
them from several branches (a changelog diffs the merged catalog four ways,
rendering and routing read it again) builds its ``Catalog`` with
``materialize=True``. The counting scans, the decoded inventory and each merged
catalog are then written once to the shared checkpoint folder. Branches read
the written copy instead of rescanning the listings and decoding manifests
again, and the lineage is cut there, so a lost executor costs a reread of that
copy rather than a recomputation from the raw tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import DEFAULT_CONFIG, CatalogConfig
from kestrel.functions.versions import parse_version
from kestrel.operators import inventory as inv
from kestrel.operators import merge as mrg
from kestrel.operators import scans
from kestrel.operators import versions as ver
from kestrel.session import cut_lineage
from kestrel.sources.store import CatalogStore
from kestrel.sources.tables import Sources


class Catalog:
    """Derived frames of one input folder."""

    def __init__(self, spark: SparkSession, root: str, config: CatalogConfig = DEFAULT_CONFIG,
                 materialize: bool = False, store_root: str | None = None):
        self.spark = spark
        self.sources = Sources(spark, root)
        self.config = config
        self.materialize = materialize
        self.store = CatalogStore(spark, store_root) if store_root else None
        self._resolutions: dict[int, DataFrame] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written to the checkpoint folder when materializing, else unchanged."""
        return cut_lineage(df) if self.materialize else df

    @cached_property
    def scans(self) -> DataFrame:
        """The scan that counts per distribution and canonical version."""
        return self.keep(scans.current_scans(self.sources.tree_files))

    @cached_property
    def scan_table(self) -> DataFrame:
        """The counting scans, always written once to the checkpoint folder.

        The inventory reads them three times (to prune the listing, to label
        components and to prune manifests). Each read would otherwise be a pass
        over the listing; the written copy has one row per tree and version.
        """
        return self.scans if self.materialize else cut_lineage(self.scans)

    @cached_property
    def stored(self) -> DataFrame:
        """Stored versions: ``distribution, version, is_snapshot, version_key``.

        With a store these are its versions; without one, every listed version counts as stored.
        """
        if self.store:
            return self.keep(self.store.versions().select(
                "distribution", "version", "is_snapshot",
                parse_version(F.col("version")).getField("key").alias("version_key"), "scan_id"))
        return self.scans.select("distribution", "version", "is_snapshot", "version_key", "scan_id")

    def _components_of(self, chosen_scans: DataFrame) -> DataFrame:
        """Components of the given scans only.

        The listing is semi-joined to the scan ids before discovery, so
        superseded scans and versions nobody asked for are dropped before the
        shuffle. The scan table has one row per tree and version; adaptive
        execution measures it and broadcasts it when it is small.
        """
        listing = self.sources.tree_files.join(chosen_scans.select("scan_id"), "scan_id", "left_semi")
        return inv.current_components(scans.discovered(listing, self.config), chosen_scans)

    def _manifests_of(self, chosen_scans: DataFrame) -> DataFrame:
        """Manifest rows of the given scans only, dropped before any shuffle of their text."""
        return self.sources.manifest_docs.join(chosen_scans.select("scan_id"), "scan_id", "left_semi")

    @cached_property
    def components(self) -> DataFrame:
        """Inventory rows without manifests: enough for name-only reports."""
        if self.store:
            return self._stored_inventory()
        return self._components_of(self.scan_table)

    def _stored_inventory(self, wanted: DataFrame | None = None) -> DataFrame:
        """Inventory rows of the store, of all versions or the ``wanted`` ones."""
        version = parse_version(F.col("version"))
        return self.store.inventory(wanted).withColumns({
            "version_key": version.getField("key"), "is_snapshot": version.getField("is_snapshot")})

    @cached_property
    def inventory(self) -> DataFrame:
        """Inventory rows with their decoded manifests."""
        if self.store:
            return self._stored_inventory()
        return self.keep(inv.with_manifests(self.components, self._manifests_of(self.scan_table), self.config))

    def release_targets(self) -> DataFrame:
        """Every stored contrib release as a target version."""
        return self.stored.where((F.col("distribution") == "contrib") & ~F.col("is_snapshot")).select(
            F.col("version").alias("target_version"), F.col("version_key").alias("target_key"))

    def release_pairs(self) -> DataFrame:
        """Consecutive stored contrib releases as ``old_version, new_version``."""
        return ver.release_pairs(self.stored).where(F.col("distribution") == "contrib").select(
            "old_version", "new_version")

    def publish_targets(self) -> DataFrame:
        return ver.publish_targets(self.sources.run_requests, self.sources.repo_tags)

    def resolve(self, targets: DataFrame) -> DataFrame:
        """Resolutions of ``targets``; computed (and written, when materializing) once per target set."""
        key = targets.semanticHash()
        if key not in self._resolutions:
            self._resolutions[key] = self.keep(ver.resolve_versions(targets, self.stored))
        return self._resolutions[key]

    def inventory_of(self, versions: DataFrame) -> DataFrame:
        """Inventory rows of the given ``distribution, version`` pairs only.

        The pairs are applied as a semi-join before the manifests are decoded:
        filters do not pass through the Python decoding step, so restricting
        first is what keeps a publish of a few targets from decoding the whole
        history.
        """
        wanted = versions.select("distribution", "version").distinct()
        if self.store:
            return self._stored_inventory(wanted)
        chosen = self.scan_table.join(wanted, ["distribution", "version"], "left_semi")
        return inv.with_manifests(self._components_of(chosen), self._manifests_of(chosen), self.config)

    def merged(self, targets: DataFrame) -> DataFrame:
        """Merged catalogs of ``targets`` (``target_version, target_key``)."""
        resolutions = self.resolve(targets)
        chosen = resolutions.where(F.col("resolved_version").isNotNull()).select(
            "distribution", F.col("resolved_version").alias("version"))
        return self.keep(mrg.merge_inventories(self.inventory_of(chosen), resolutions))
