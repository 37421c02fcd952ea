"""Catalog jobs: each takes a session and the folder of raw tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one composes the
operators of ``kestrel.operators`` into one lazy plan over the whole input
(every tree, version, target and page at once) and returns exactly the columns
its report promises. Jobs that keep state (the stored catalog, rewritten pages,
streaming progress) write it below the shared checkpoint folder of the
session, in a new folder per run, and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import DEFAULT_CONFIG, CatalogConfig
from kestrel.functions.versions import parse_version
from kestrel.operators import diff as dif
from kestrel.operators import history as hist
from kestrel.operators import inventory as inv
from kestrel.operators import manifests as man
from kestrel.operators import pages as pg
from kestrel.operators import refresh as ref
from kestrel.operators import render as ren
from kestrel.operators import scans as scn
from kestrel.operators import spelling as spl
from kestrel.operators import versions as ver
from kestrel.plans.catalog import Catalog
from kestrel.schema import METADATA_DDL
from kestrel.session import cut_lineage, work_folder
from kestrel.sources import yaml_inventory as yml
from kestrel.sources.files import read_files, write_files
from kestrel.sources.store import CatalogStore
from kestrel.sources.tables import read_table

INVENTORY_COLUMNS = ["distribution", "version", "component_type", "subtype", "name"]
MERGED_COLUMNS = ["target_version", "component_type", "name", "subtype", "source_repo", "has_metadata",
                  "distributions"]
MATRIX_COLUMNS = ["target_version", "component_type", "name", "subtype", "link", "marked", "display",
                  "traces", "metrics", "logs", "stability"]
CHANGE_COLUMNS = ["old_version", "new_version", "component_type", "change_kind", "name", "item",
                  "old_value", "new_value"]


# ---------------------------------------------------------------------------
# Listings, discovery and manifests
# ---------------------------------------------------------------------------

def current_scans(spark: SparkSession, root: str) -> DataFrame:
    """The scan that counts per tree and canonical version, with scan and file counts."""
    return Catalog(spark, root).scans.select("distribution", "version", "scan_id", "scans", "files")


def scan_trees(spark: SparkSession, root: str) -> DataFrame:
    """Candidate component directories of every scan."""
    return scn.scan_trees(read_table(spark, root, "tree_files"))


def discover_components(spark: SparkSession, root: str) -> DataFrame:
    """Top-level components of every scan."""
    candidates = scn.scan_trees(read_table(spark, root, "tree_files"))
    return scn.discover_components(candidates).select("scan_id", "component_type", "name")


def discover_nested(spark: SparkSession, root: str) -> DataFrame:
    """Components inside subtype directories of every scan."""
    candidates = scn.scan_trees(read_table(spark, root, "tree_files"))
    return scn.discover_nested(candidates).select("scan_id", "component_type", "subtype", "name")


def ingest_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest decoded: usable or not, why not, and the whole document as JSON."""
    decoded = man.ingest_manifests(read_table(spark, root, "manifest_docs"))
    return decoded.select("manifest_id", "has_metadata", "parse_error", "manifest_json")


def manifest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Manifests that give no metadata, with the reason and the decoder's message."""
    return man.manifest_quarantine(man.decode_manifests(read_table(spark, root, "manifest_docs")))


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """The normalized status block of every usable manifest."""
    return man.normalize_status(man.decode_manifests(read_table(spark, root, "manifest_docs")))


def normalize_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per attribute and resource attribute of every usable manifest."""
    return man.normalize_attributes(man.decode_manifests(read_table(spark, root, "manifest_docs")))


def normalize_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per metric of every usable manifest."""
    return man.normalize_metrics(man.decode_manifests(read_table(spark, root, "manifest_docs")))


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every discovered component of every scan with its manifest and whether it is usable."""
    components = scn.discovered(read_table(spark, root, "tree_files"))
    paired = inv.attach_metadata(components, read_table(spark, root, "manifest_docs"))
    return paired.select("scan_id", "component_type", "subtype", "name", "manifest_id", "has_metadata")


def scan_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory: components of each tree and version from the scan that counts."""
    return Catalog(spark, root).inventory.select(
        "distribution", "version", "repository", "component_type", "subtype", "name", "has_metadata",
        "manifest_id")


def manifest_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unusable manifests of the counting scans per tree, version and reason."""
    catalog = Catalog(spark, root)
    counting = catalog.scan_table.select("scan_id", "distribution", "version")
    manifests = catalog.sources.manifest_docs.select("manifest_id", "scan_id", "content").join(
        counting, "scan_id")
    decoded = man.decode_manifests(manifests, ("manifest_id", "distribution", "version"))
    return hist.manifest_error_summary(decoded)


# ---------------------------------------------------------------------------
# Row-local views of the inventory
# ---------------------------------------------------------------------------

def drop_experimental(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Inventory rows without the experimental ``x{type}`` components."""
    return inv.drop_experimental(Catalog(spark, root, store_root=store_root).components).select(*INVENTORY_COLUMNS)


def flag_unmaintained(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every inventory row with whether its stability has an ``unmaintained`` level."""
    catalog = Catalog(spark, root, store_root=store_root)
    return inv.flag_unmaintained(catalog.inventory).select(*INVENTORY_COLUMNS, "unmaintained")


def filter_subtype(spark: SparkSession, root: str, subtype: str | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Inventory rows of one subtype; ``None`` selects rows without one."""
    return inv.filter_subtype(Catalog(spark, root, store_root=store_root).components, subtype).select(*INVENTORY_COLUMNS)


def signal_stability(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One level per signal of every inventory component."""
    return inv.signal_stability(Catalog(spark, root, store_root=store_root).inventory)


def subtype_coverage(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Distinct subtypes per inventory and component type, with component counts."""
    return inv.subtype_coverage(Catalog(spark, root, store_root=store_root).components)


def inventory_counts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Component counts per tree, version and type, with subtotals."""
    catalog = Catalog(spark, root, store_root=store_root)
    return inv.inventory_counts(catalog.inventory, catalog.stored if store_root else catalog.scan_table)


def component_vocabulary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """All distinct component names across the history."""
    return inv.component_vocabulary(Catalog(spark, root, store_root=store_root).components)


# ---------------------------------------------------------------------------
# Versions
# ---------------------------------------------------------------------------

def version_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Tags that are versions, with canonical label and rank."""
    return ver.version_catalog(read_table(spark, root, "repo_tags")).select(
        "tag_id", "distribution", "label", "major", "minor", "patch", "is_snapshot", "rank")


def latest_release(spark: SparkSession, root: str) -> DataFrame:
    """The newest tagged release per tree."""
    return ver.latest_release(read_table(spark, root, "repo_tags")).select("distribution", "version")


def next_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The label of each tree's next main-branch snapshot."""
    return ver.next_snapshot(read_table(spark, root, "repo_tags"))


def list_versions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored versions, newest first, with their position."""
    return ver.list_versions(Catalog(spark, root, store_root=store_root).stored)


def filter_versions(spark: SparkSession, root: str, kind: str = "release", store_root: str | None = None) -> DataFrame:
    """Stored releases only (``kind='release'``) or snapshots only (``kind='snapshot'``)."""
    return ver.filter_versions(Catalog(spark, root, store_root=store_root).stored, kind)


def release_pairs(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Each stored release with the stored release before it."""
    pairs = ver.release_pairs(Catalog(spark, root, store_root=store_root).stored)
    return pairs.select("distribution", "old_version", "new_version")


def _publish_targets(catalog: Catalog) -> DataFrame:
    return catalog.publish_targets().where(F.col("target_version").isNotNull()).select(
        "target_version", "target_key").distinct()


def resolve_versions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored version each tree uses for every requested publish target."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return catalog.resolve(_publish_targets(catalog))


def pending_versions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Specific-version requests that still need a scan."""
    catalog = Catalog(spark, root, store_root=store_root)
    return ver.pending_versions(catalog.sources.run_requests, catalog.stored)


def unscanned_releases(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Tagged releases without a listing."""
    catalog = Catalog(spark, root, store_root=store_root)
    return ver.unscanned_releases(catalog.sources.repo_tags, catalog.stored)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether each run request can run, and why not."""
    catalog = Catalog(spark, root)
    return ref.validate_requests(catalog.sources.run_requests, catalog.sources.tree_files)


def version_mismatch_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per publish request and tree, the version used and the rule that chose it."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    targets = catalog.publish_targets()
    return hist.version_mismatch_report(targets, catalog.resolve(_publish_targets(catalog)))


# ---------------------------------------------------------------------------
# Merged catalogs, matrices and tables
# ---------------------------------------------------------------------------

def merge_inventories(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The merged core and contrib catalog of every publish target."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return catalog.merged(_publish_targets(catalog)).select(*MERGED_COLUMNS)


def display_distributions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Displayed distributions of every merged component."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return catalog.merged(_publish_targets(catalog)).select(
        "target_version", "component_type", "name",
        ren.display_distributions(F.col("distributions")).alias("display"))


def stability_matrix(spark: SparkSession, root: str, config: CatalogConfig = DEFAULT_CONFIG,
                     store_root: str | None = None) -> DataFrame:
    """The stability matrix of every publish target."""
    catalog = Catalog(spark, root, config, materialize=True, store_root=store_root)
    return ren.stability_matrix(catalog.merged(_publish_targets(catalog)), config).select(*MATRIX_COLUMNS)


def history_stability_matrix(spark: SparkSession, root: str,
                             config: CatalogConfig = DEFAULT_CONFIG,
                             store_root: str | None = None) -> DataFrame:
    """The stability matrix with every stored contrib release as a target, in one job."""
    catalog = Catalog(spark, root, config, materialize=True, store_root=store_root)
    return ren.stability_matrix(catalog.merged(catalog.release_targets()), config).select(*MATRIX_COLUMNS)


def _rendered(catalog: Catalog, targets: DataFrame) -> DataFrame:
    resolved = catalog.resolve(targets)
    complete = (
        resolved.groupBy("target_version")
        .agg(F.bool_and(F.col("resolved_version").isNotNull()).alias("complete"))
        .where("complete").select("target_version")
    )
    merged = catalog.merged(targets)
    return ren.render_tables(ren.stability_matrix(merged, catalog.config), complete, catalog.config)


def render_tables(spark: SparkSession, root: str, config: CatalogConfig = DEFAULT_CONFIG,
                  store_root: str | None = None) -> DataFrame:
    """Every Markdown table section of every publish target's merged catalog."""
    catalog = Catalog(spark, root, config, materialize=True, store_root=store_root)
    return _rendered(catalog, _publish_targets(catalog))


def unmaintained_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Unmaintained components in each publish target's merged catalog."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return hist.unmaintained_report(catalog.merged(_publish_targets(catalog)))


# ---------------------------------------------------------------------------
# Changes between releases
# ---------------------------------------------------------------------------

def _release_sides(catalog: Catalog) -> DataFrame:
    pairs = catalog.release_pairs()
    return catalog.keep(dif.paired_sides(catalog.merged(catalog.release_targets()), pairs))


def release_changelog(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """All changes between each stored contrib release and the one before it."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return dif.diff_sides(_release_sides(catalog)).select(*CHANGE_COLUMNS)


def added_components(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Components new in each contrib release."""
    return dif.added_components(_release_sides(Catalog(spark, root, materialize=True, store_root=store_root)))


def removed_components(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Components gone in each contrib release."""
    return dif.removed_components(_release_sides(Catalog(spark, root, materialize=True, store_root=store_root)))


def stability_changes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Signals whose stability level changed in each contrib release."""
    return dif.stability_changes(_release_sides(Catalog(spark, root, materialize=True, store_root=store_root)))


def distribution_changes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Distributions gained and lost in each contrib release."""
    return dif.distribution_changes(_release_sides(Catalog(spark, root, materialize=True, store_root=store_root)))


def changelog_markdown(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One Markdown change summary per consecutive contrib release pair."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    pairs = catalog.release_pairs()
    changes = dif.diff_sides(_release_sides(catalog))
    return ren.changelog_markdown(changes, pairs)


def publish_change_summaries(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per publish request, what changed since the contrib release before the published one.

    The new side is the catalog merged for the request's target, the old side the
    one merged for the release before the contrib version that the target uses.
    ``summary`` is null when there is no such release or a tree stores none.
    """
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    requests = catalog.publish_targets().where(F.col("raw_version").isNull() | F.col("target_version").isNotNull())
    used = catalog.resolve(_publish_targets(catalog)).where(F.col("distribution") == "contrib").select(
        "target_version", F.col("resolved_version").alias("new_version"))
    published = catalog.keep(used.join(catalog.release_pairs(), "new_version", "left"))
    pairs = published.where(F.col("old_version").isNotNull()).select(
        "old_version", F.col("target_version").alias("new_version"))
    targets = _labelled_targets(pairs.select(F.explode(F.array("old_version", "new_version")).alias("label")).distinct())
    incomplete = catalog.resolve(targets).where(F.col("resolved_version").isNull()).select("target_version")
    complete = pairs
    for side in ("old_version", "new_version"):
        complete = complete.join(incomplete.withColumnRenamed("target_version", side), side, "left_anti")
    changes = dif.diff_sides(catalog.keep(dif.paired_sides(catalog.merged(targets), complete)))
    summaries = ren.changelog_markdown(changes, complete).select(
        F.col("new_version").alias("target_version"), F.col("markdown").alias("summary"))
    return requests.select("request_id", "target_version").join(published, "target_version", "left").join(
        summaries, "target_version", "left").select("request_id", "target_version", "old_version", "new_version", "summary")


def _labelled_targets(labels: DataFrame) -> DataFrame:
    parsed = parse_version(F.col("label"))
    return labels.select(parsed.getField("label").alias("target_version"),
                         parsed.getField("key").alias("target_key")).where(F.col("target_version").isNotNull())


def diff_inventories(spark: SparkSession, root: str, old_version: str | None = None,
                     new_version: str | None = None, store_root: str | None = None) -> DataFrame:
    """All changes between two merged inventories.

    Without arguments the newest stored contrib release is compared with the
    release before it, which is what a release's changelog shows.
    """
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    if old_version is None and new_version is None:
        pairs = (
            ver.release_pairs(catalog.stored).where(F.col("distribution") == "contrib")
            .orderBy(F.desc("new_key")).limit(1).select("old_version", "new_version")
        )
    else:
        if old_version is None or new_version is None:
            raise ValueError("give both old_version and new_version, or neither")
        labels = spark.createDataFrame([(old_version, new_version)], "old string, new string")
        parsed_old, parsed_new = parse_version(F.col("old")), parse_version(F.col("new"))
        pairs = labels.select(parsed_old.getField("label").alias("old_version"),
                              parsed_new.getField("label").alias("new_version"))
        if any(label is None for label in pairs.first()):
            raise ValueError(f"not versions: {old_version!r}, {new_version!r}")
    targets = _labelled_targets(
        pairs.select(F.explode(F.array("old_version", "new_version")).alias("label")).distinct())
    changes = dif.diff_inventories(catalog.merged(targets), pairs)
    return changes.select("component_type", "change_kind", "name", "item", "old_value", "new_value")


# ---------------------------------------------------------------------------
# Documentation pages
# ---------------------------------------------------------------------------

def replace_section(spark: SparkSession, root: str, marker_id: str, new_content: str,
                    prefix: str = "GENERATED", source: str | None = None) -> DataFrame:
    """Replace the section ``marker_id`` of every page with ``new_content``, inserted literally."""
    config = DEFAULT_CONFIG.with_markers(prefix, source)
    return pg.replace_section(read_table(spark, root, "doc_pages"), marker_id, new_content, config)


def replace_sections(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` (``docs_root, path, ordinal, marker_id, new_content``) to every page in order."""
    pages = read_table(spark, root, "doc_pages")
    return pg.replace_sections(pages, updates).select("page_id", "ordinal", "marker_id", "found", "content")


def marker_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every generated-section marker pair of every page."""
    return pg.marker_audit(read_table(spark, root, "doc_pages"))


def _routed(catalog: Catalog, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables rendered for all publish requests, and where each request's tables go, without their text.

    Many requests share a target, so its tables are written once and not for each of them.
    """
    requests = catalog.publish_targets().where(
        F.col("target_version").isNotNull() & F.col("docs_root").isNotNull())
    sections = catalog.keep(_rendered(catalog, requests.select("target_version", "target_key").distinct()))
    return sections, pg.route_sections(sections, requests.select("request_id", "docs_root", "target_version"), pages,
                                       catalog.config).drop("content")


def route_sections(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Page and marker of each rendered table of each publish request, with its status."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return _routed(catalog, pg.read_pages(catalog.sources.doc_pages))[1].select(
        "request_id", "table_key", "path", "marker_id", "status")


def _updates(catalog: Catalog, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each table of each publish request goes, and the updates of pages that follow."""
    sections, routed = _routed(catalog, pages)
    routed = catalog.keep(routed)
    return routed, pg.section_updates(routed, catalog.sources.run_requests.select("request_id", "requested_at"), sections)


def _patched_pages(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    pages = pg.read_pages(catalog.sources.doc_pages)
    routed, updates = _updates(catalog, pages)
    return routed, pg.rewrite_pages(pages, updates, catalog.config)


def rewrite_pages(spark: SparkSession, root: str, output_root: str | None = None,
                  config: CatalogConfig = DEFAULT_CONFIG, store_root: str | None = None) -> DataFrame:
    """Patch every page of the publish requests and write the changed ones to ``output_root``.

    ``output_root`` must not exist; by default a new folder below the
    checkpoint root is used. Returns the written pages.
    """
    catalog = Catalog(spark, root, config, materialize=True, store_root=store_root)
    _, changed = _patched_pages(catalog)
    target = output_root or work_folder(spark, "pages")
    pg.write_pages(changed, target)
    return pg.read_written(spark, target)


def publish_component_docs(spark: SparkSession, root: str, output_root: str | None = None,
                           config: CatalogConfig = DEFAULT_CONFIG, store_root: str | None = None) -> DataFrame:
    """The publishing job: resolve, merge, render, route and patch, then write changed pages.

    Returns one row per publish request and table: its target, page, marker,
    routing status and whether the page was written.
    """
    catalog = Catalog(spark, root, config, materialize=True, store_root=store_root)
    routed, changed = _patched_pages(catalog)
    target = output_root or work_folder(spark, "pages")
    pg.write_pages(changed, target)
    written = pg.read_written(spark, target).select("docs_root", "path", F.lit(True).alias("written"))
    return routed.join(written, ["docs_root", "path"], "left").select(
        "request_id", "docs_root", "target_version", "table_key", "path", "marker_id", "status",
        (F.col("status") == "updated").alias("applied"),
        F.coalesce("written", F.lit(False)).alias("page_written"))


# ---------------------------------------------------------------------------
# Spelling
# ---------------------------------------------------------------------------

def read_spell_report(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every spell-check report line."""
    return spl.read_spell_report(read_table(spark, root, "spell_report"))


def _known(catalog: Catalog) -> DataFrame:
    findings = spl.read_spell_report(catalog.sources.spell_report)
    vocabulary = inv.component_vocabulary(catalog.components)
    return spl.known_words(findings, vocabulary, catalog.sources.doc_pages)


def known_words(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per page with findings, the flagged words that are component names."""
    return _known(Catalog(spark, root, store_root=store_root))


def _spelling_updates(catalog: Catalog) -> DataFrame:
    return spl.update_spelling_ignores(_known(catalog), catalog.sources.doc_pages)


def merge_ignore_words(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Pages with flagged component names, their ignore lists merged."""
    catalog = Catalog(spark, root, store_root=store_root)
    known = _known(catalog).where(F.size("words") > 0)
    pages = catalog.sources.doc_pages.select("page_id", "docs_root", "path", "content")
    merged = spl.merge_ignore_words(F.col("content"), F.col("words"))
    return pages.join(known, ["docs_root", "path"]).select(
        "page_id", merged["updated"].alias("updated"), merged["content"].alias("content"))


def update_spelling_ignores(spark: SparkSession, root: str, output_root: str | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Add flagged component names to the pages' ignore lists and write the rewritten pages.

    Rewritten pages go to ``output_root`` (by default a new folder below the
    checkpoint root), and the summary of each docs root to ``{output_root}.report``.
    The result has one row per page with findings.
    """
    catalog = Catalog(spark, root, store_root=store_root)
    updates = cut_lineage(_spelling_updates(catalog))
    target = output_root or work_folder(spark, "spelling-pages")
    spl.write_rewritten(updates, target)
    spl.spelling_summary(updates, spl.read_spell_report(catalog.sources.spell_report)).write.parquet(f"{target}.report")
    return updates.select("docs_root", "path", "updated", "missing", "words_added", "content")


def spelling_summary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per docs root, pages updated and words added, then what is left flagged."""
    catalog = Catalog(spark, root, store_root=store_root)
    findings = spl.read_spell_report(catalog.sources.spell_report)
    return spl.spelling_summary(_spelling_updates(catalog), findings)


def update_docs_site(spark: SparkSession, root: str, output_root: str | None = None, config: CatalogConfig = DEFAULT_CONFIG,
                     store_root: str | None = None) -> DataFrame:
    """The whole documentation update: publish tables, then add flagged component names to ignore lists.

    Every page in which a section was found or an ignore list merged is written as
    a file ``{output_root}/{docs_root}/{path}``. A table beside that folder,
    ``{output_root}.report``, has per docs root the pages updated, the words added,
    and the findings and pages left. Neither may exist yet; by default they are new
    and below the checkpoint root. Returns the written pages, with the numbers of
    sections replaced and words added.
    """
    catalog = Catalog(spark, root, config, materialize=True, store_root=store_root)
    pages = pg.read_pages(pg.latest_pages(catalog.sources.doc_pages))
    sections = pg.replace_sections(pages, _updates(catalog, pages)[1], config)
    findings = spl.read_spell_report(catalog.sources.spell_report)
    spelled = catalog.sources.run_requests.where((F.col("mode") == "spelling") & F.col("docs_root").isNotNull()).select("docs_root")
    known = spl.known_words(findings.join(spelled.distinct(), "docs_root", "left_semi"),
                            inv.component_vocabulary(catalog.components), pages)
    changed = cut_lineage(spl.changed_pages(pages, sections, known))
    target = output_root or work_folder(spark, "site")
    write_files(changed.select(F.concat_ws("/", "docs_root", "path").alias("path"), "content"), target)
    spl.spelling_summary(changed.withColumn("updated", F.lit(True)), findings).write.parquet(f"{target}.report")
    return changed.select("docs_root", "path", "sections", "words_added", "content")


# ---------------------------------------------------------------------------
# Inventory documents
# ---------------------------------------------------------------------------

def export_inventory_yaml(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One YAML document per stored tree, version and component type."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return yml.export_inventory(catalog.inventory, catalog.stored, catalog.config)


def export_inventory_files(spark: SparkSession, root: str, folder: str, store_root: str | None = None) -> None:
    """Write the exported documents as files below ``folder``, which must not exist yet."""
    write_files(export_inventory_yaml(spark, root, store_root), folder)


def import_inventory_yaml(spark: SparkSession, root: str) -> DataFrame:
    """Component rows read back from the exported documents."""
    documents = export_inventory_yaml(spark, root)
    return yml.import_inventory(documents).select(
        "distribution", "version", "component_type", "ordinal", "subtype", "name", "has_metadata")


def import_inventory_files(spark: SparkSession, folder: str) -> DataFrame:
    """Component rows of an inventory kept as files ``{folder}/{distribution}/{version}/{type}.yaml``.

    This is how an existing directory store is brought into the catalog. A
    missing version or type file simply gives no rows; a record without a name
    gives a row with ``error`` set.
    """
    documents = yml.read_documents(spark, [f"{folder.rstrip('/')}/*/*/*.yaml"])
    return yml.import_inventory(documents)


# ---------------------------------------------------------------------------
# History reports
# ---------------------------------------------------------------------------

def component_lifetimes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """First and last release of every component, with release and gap counts."""
    catalog = Catalog(spark, root, store_root=store_root)
    return hist.component_lifetimes(catalog.components, catalog.stored)


def removal_notice(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """For each component removed in a contrib release, how many releases before had announced it."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return hist.removal_notice(catalog.merged(catalog.release_targets()), catalog.stored)


def stability_timeline(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Runs of consecutive releases with the same level, per component signal."""
    return hist.stability_timeline(Catalog(spark, root, store_root=store_root).inventory)


def maintainer_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per release and code owner, the components they maintain, alone or not."""
    return hist.maintainer_load(Catalog(spark, root, store_root=store_root).inventory)


def metric_changes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Metrics that components gained, lost or redefined from one release to the next."""
    catalog = Catalog(spark, root, materialize=True, store_root=store_root)
    return hist.metric_changes(catalog.inventory, ver.release_pairs(catalog.stored))


def source_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many files of each component were added, removed, changed or kept from one release to the next."""
    catalog = Catalog(spark, root, materialize=True)
    return hist.source_changes(catalog.sources.tree_files, catalog.components, catalog.stored)


# ---------------------------------------------------------------------------
# Refresh jobs over a stored catalog
# ---------------------------------------------------------------------------

def _new_store(spark: SparkSession, store_root: str | None) -> CatalogStore:
    return CatalogStore(spark, store_root or work_folder(spark, "catalog"))


def ingest_latest_release(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store each tree's newest tagged release unless it is stored already."""
    catalog = Catalog(spark, root, materialize=True)
    store = _new_store(spark, store_root)
    return ref.ingest_latest_release(store, catalog.sources.repo_tags, catalog.scans, catalog.inventory_of)


def nightly_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The nightly run: newest release per tree, then one fresh snapshot per tree."""
    catalog = Catalog(spark, root, materialize=True)
    store = _new_store(spark, store_root)
    return ref.nightly_refresh(store, catalog.sources.repo_tags, catalog.scans, catalog.inventory_of)


def scan_requested_versions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Serve the specific-version scan requests in order."""
    catalog = Catalog(spark, root, materialize=True)
    store = _new_store(spark, store_root)
    return ref.scan_requested_versions(store, catalog.sources.run_requests, catalog.scans, catalog.inventory_of)


def serve_scan_requests(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Serve nightly, release, snapshot and specific requests in order against one growing catalog."""
    catalog = Catalog(spark, root, materialize=True)
    store = _new_store(spark, store_root)
    return ref.serve_scan_requests(store, catalog.sources.run_requests, catalog.sources.repo_tags, catalog.scans,
                                   catalog.inventory_of)


def replace_snapshots(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store every listed version, then keep only the newest snapshot of each tree."""
    catalog = Catalog(spark, root, materialize=True)
    store = _new_store(spark, store_root)
    ref.backfill(store, catalog.scans, catalog.inventory_of)
    return ref.replace_snapshots(store, catalog.scans, catalog.inventory_of)


def remove_snapshots(spark: SparkSession, root: str, distribution: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Drop all stored snapshots of one tree (or every tree), from ``store_root`` or a new store of all listed versions."""
    if store_root:
        return ref.remove_snapshots(CatalogStore(spark, store_root), distribution)
    catalog = Catalog(spark, root, materialize=True)
    store = _new_store(spark, None)
    ref.backfill(store, catalog.scans, catalog.components.select(
        *INVENTORY_COLUMNS, "directory", F.lit(None).cast("boolean").alias("has_metadata"),
        F.lit(None).cast(METADATA_DDL).alias("metadata"), F.lit(None).cast("string").alias("manifest_json"), "scan_id",
        inv.repository_column(catalog.config).alias("repository")))
    return ref.remove_snapshots(store, distribution)


def backfill_catalog(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store every listed version not stored yet; all stored versions with their component counts.

    Changelog, matrix and publish jobs read such a store when given its ``store_root``.
    """
    catalog = Catalog(spark, root, materialize=True)
    store = _new_store(spark, store_root)
    ref.backfill(store, catalog.scans, catalog.inventory_of)
    return ref.stored_counts(store).select(
        "distribution", "version", F.coalesce("repository", inv.repository_column(catalog.config)).alias("repository"),
        "is_snapshot", "scan_id", "components", "with_metadata")


def restore_catalog(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Build the stored catalog from inventory files ``{folder}/{distribution}/{version}/{type}.yaml`` alone.

    Returns every restored version with its repository and the numbers of its files and components.
    """
    return ref.restore(_new_store(spark, store_root), yml.parse_documents(read_files(spark, folder, ".yaml")))


# ---------------------------------------------------------------------------
# Streaming ingestion
# ---------------------------------------------------------------------------

def stream_inventory_ingest(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Ingest listings and manifests as streams; the current inventory afterwards."""
    from kestrel.streaming.ingest import stream_inventory_ingest as run

    return run(spark, root, state_root)


def stream_spell_findings(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Ingest spell-check lines as a stream; per page, the flagged words that are component names."""
    from kestrel.streaming.ingest import stream_spell_findings as run

    return run(spark, root, state_root)
