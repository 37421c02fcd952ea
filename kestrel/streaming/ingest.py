"""Structured Streaming ingestion of listings, manifests and spell-check reports.

Rows arrive in any order and batching, and may be delivered more than once. The
streams keep no state of their own. Each micro-batch is reduced to partial
aggregates that can be merged again later (``bool_or``, ``max`` and distinct
row ids). A ``foreachBatch`` sink writes them to a folder named after the batch
id and overwrites that folder, so a batch replayed after a restart replaces its
own earlier output instead of adding to it. The current state is a batch view
over those partials, with the same operators the batch jobs use:

- a late rescan of a tree and version replaces the earlier scan whole, because
  the counting scan is chosen only when the view is read;
- a repeated row changes nothing, because every partial merges idempotently.

Batches belong to generations of a fixed number. The last batch of a generation
merges all its partials into one that opens the next. Readers take the newest
generation that is open, so they never meet more than one generation's batches,
however long the stream has run.

Offsets and the sink's progress live in the stream's checkpoint folder, so a
stopped stream picks up where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import DEFAULT_CONFIG, CatalogConfig
from kestrel.operators import inventory as inv
from kestrel.operators import scans as scn
from kestrel.operators import spelling as spl
from kestrel.session import work_folder
from kestrel.sources.files import exists, list_folders

# Batches whose partials are merged into one.
GENERATION = 50


def _table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int) -> DataFrame:
    """A file stream over ``{root}/{name}.parquet``, a single file or a folder of part files.

    The path is given as a one-match glob, which the file source accepts for
    both layouts; files added to a folder later are picked up by the next run.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    pattern = f"{root.rstrip('/')}/{name}[.]parquet"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def _batch_writer(state_root: str, reducers: dict, generation: int):
    """A ``foreachBatch`` function writing ``reduce(batch)`` to ``{state_root}/{part}/{generation}/batch={id}``.

    The batch is cached once when several partials are taken from it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        number = batch_id // generation
        if len(reducers) > 1:
            batch = batch.persist()
        try:
            for part, reduce in reducers.items():
                reduce(batch).write.mode("overwrite").parquet(f"{state_root}/{part}/{number:09d}/batch={batch_id}")
        finally:
            if len(reducers) > 1:
                batch.unpersist()
        if (batch_id + 1) % generation == 0:
            for part in reducers:
                # Overwritten if the batch is replayed; Spark marks the folder when it is complete.
                merged = _merged(part, batch.sparkSession.read.parquet(f"{state_root}/{part}/{number:09d}"))
                merged.write.mode("overwrite").parquet(f"{state_root}/{part}/{number + 1:09d}/batch=-1")

    return write


def _run(stream: DataFrame, state_root: str, name: str, reducers: dict, generation: int) -> None:
    query = (
        stream.writeStream
        .foreachBatch(_batch_writer(state_root, reducers, generation))
        .option("checkpointLocation", f"{state_root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _merged(part: str, rows: DataFrame) -> DataFrame:
    """One partial for the rows of many."""
    if part == "candidates":
        return rows.groupBy("scan_id", "directory", "component_type", "depth").agg(
            F.bool_or("has_go").alias("has_go"), F.bool_or("has_manifest").alias("has_manifest"))
    if part == "scans":
        return rows.groupBy("scan_id", "distribution", "version").agg(F.max("scan_time").alias("scan_time"))
    return rows.drop("batch").dropDuplicates(["manifest_id" if part == "manifests" else "line_id"])


def _state(spark: SparkSession, state_root: str, part: str, schema: str) -> DataFrame:
    """The merged partials of all batches so far; no rows before the first one."""
    folders = list_folders(f"{state_root}/{part}")
    opened = [name for name in folders if int(name) == 0 or exists(f"{state_root}/{part}/{name}/batch=-1/_SUCCESS")]
    if not opened:
        return spark.createDataFrame([], schema)
    return _merged(part, spark.read.schema(schema).parquet(f"{state_root}/{part}/{max(opened)}"))


CANDIDATE_SCHEMA = "scan_id bigint, directory string, component_type string, depth int, has_go boolean," \
                   " has_manifest boolean"
SCAN_SCHEMA = "scan_id bigint, distribution string, version string, scan_time timestamp"
MANIFEST_SCHEMA = "manifest_id bigint, scan_id bigint, path string, content string"


def ingest_inventory_batches(spark: SparkSession, root: str, state_root: str,
                             files_per_batch: int = 1000, config: CatalogConfig = DEFAULT_CONFIG,
                             generation: int = GENERATION) -> None:
    """Run the listing and manifest streams until the input present now is consumed."""
    _run(_table_stream(spark, root, "tree_files", files_per_batch), state_root, "tree_files", {
        "candidates": lambda b: scn.scan_trees(b, config),
        "scans": lambda b: b.groupBy("scan_id", "distribution", "version").agg(
            F.max("listed_at").alias("scan_time")),
    }, generation)
    _run(_table_stream(spark, root, "manifest_docs", files_per_batch), state_root, "manifest_docs", {
        "manifests": lambda b: b.select("manifest_id", "scan_id", "path", "content"),
    }, generation)


def inventory_view(spark: SparkSession, state_root: str, config: CatalogConfig = DEFAULT_CONFIG) -> DataFrame:
    """The inventory as of the batches ingested so far."""
    candidates = _state(spark, state_root, "candidates", CANDIDATE_SCHEMA)
    summaries = _state(spark, state_root, "scans", SCAN_SCHEMA).withColumn("files", F.lit(None).cast("bigint"))
    manifests = _state(spark, state_root, "manifests", MANIFEST_SCHEMA)
    components = inv.current_components(scn.components_of(candidates, config), scn.choose_current(summaries))
    return inv.with_manifests(components, manifests, config)


def stream_inventory_ingest(spark: SparkSession, root: str, state_root: str | None = None,
                            files_per_batch: int = 1000) -> DataFrame:
    """Ingest listings and manifests as streams, then return the current inventory.

    ``state_root`` holds the partials and stream checkpoints; rerunning with the
    same folder resumes from the checkpoints. By default a new folder below the
    session's checkpoint root is used.
    """
    state_root = state_root or work_folder(spark, "stream-inventory")
    ingest_inventory_batches(spark, root, state_root, files_per_batch)
    return inventory_view(spark, state_root).select(
        "distribution", "version", "component_type", "subtype", "name", "has_metadata")


FINDING_SCHEMA = "line_id bigint, run_id bigint, docs_root string, path string, line int, col int, word string"


def ingest_spell_batches(spark: SparkSession, root: str, state_root: str, files_per_batch: int = 1000,
                         generation: int = GENERATION) -> None:
    """Run the spell-report stream until the input present now is consumed."""
    _run(_table_stream(spark, root, "spell_report", files_per_batch), state_root, "spell_report",
         {"findings": spl.read_spell_report}, generation)


def spell_findings_view(spark: SparkSession, state_root: str, vocabulary: DataFrame) -> DataFrame:
    """Per page with findings: the distinct flagged words that are names, and how many findings match."""
    findings = _state(spark, state_root, "findings", FINDING_SCHEMA)
    names = vocabulary.select(F.col("name").alias("word"), F.lit(True).alias("is_name")).distinct()
    return (
        findings.join(names, "word", "left")
        .groupBy("docs_root", "path")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("is_name"), F.col("word")))).alias("words"),
            F.count_if(F.coalesce(F.col("is_name"), F.lit(False))).alias("findings"),
        )
    )


def stream_spell_findings(spark: SparkSession, root: str, state_root: str | None = None,
                          files_per_batch: int = 1000) -> DataFrame:
    """Read spell-check lines as a stream; per page, the flagged words that are component names."""
    from kestrel.plans.catalog import Catalog

    state_root = state_root or work_folder(spark, "stream-spelling")
    ingest_spell_batches(spark, root, state_root, files_per_batch)
    vocabulary = inv.component_vocabulary(Catalog(spark, root).components)
    return spell_findings_view(spark, state_root, vocabulary)
