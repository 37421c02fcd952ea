"""The stored catalog: inventories of the versions a refresh job has kept.

Layout below one root folder, both tables append-only Parquet:

- ``components/``, partitioned by ``commit``, ``distribution`` and ``version``: the
  component rows of every stored version.
- ``log/``: one row per stored or dropped version, in commit order.
- ``rejected/``: records of imported inventories that could not be stored.

A version is stored when its latest log row says ``store``; its rows are the
partition of that commit. The log thus lists the live partitions, and readers
open these alone: dropping a version appends a ``drop`` row, and from then on
its partition is neither listed nor scanned. Its files stay until the storage's
retention policy takes them. A job that stops half way leaves the previous state
readable and a rerun completes it. Components are always written before the log
row that makes them visible, and a new snapshot is logged before older ones are
dropped. Nothing is ever deleted or overwritten in place, so readers never see a
partial write.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.schema import METADATA_DDL
from kestrel.session import cut_lineage

COMPONENT_COLUMNS = [
    "distribution", "version", "component_type", "subtype", "name", "directory",
    "has_metadata", "metadata", "manifest_json", "scan_id", "repository",
]
COMPONENTS_SCHEMA = (
    "distribution string, version string, component_type string, subtype string, name string,"
    f" directory string, has_metadata boolean, metadata {METADATA_DDL}, manifest_json string,"
    " scan_id bigint, repository string, commit string"
)
LOG_SCHEMA = (
    "commit string, seq bigint, distribution string, version string, action string,"
    " is_snapshot boolean, components bigint, scan_id bigint, repository string"
)
# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = "\"#%'*/:=?\\{[]^\x7f"


def _partition_folder(name: str, value: str) -> str:
    escaped = "".join(f"%{ord(c):02X}" if c in ESCAPED or c < " " else c for c in value)
    return f"{name}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


class CatalogStore:
    """Read and commit versions of a stored catalog under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def components_path(self) -> str:
        return f"{self.root}/components"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def log(self) -> DataFrame:
        return self._read(LOG_SCHEMA, self.log_path)

    def _read(self, schema: str, base: str, *folders: str) -> DataFrame:
        """Rows of the table ``base``, or of these partitions only; none where nothing was written yet."""
        try:
            return self.spark.read.schema(schema).option("basePath", base).parquet(*(folders or [base]))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def versions(self) -> DataFrame:
        """Stored versions with the commit holding their rows."""
        latest = Window.partitionBy("distribution", "version").orderBy(F.desc("seq"))
        return (
            self.log().withColumn("n", F.row_number().over(latest))
            .where((F.col("n") == 1) & (F.col("action") == "store"))
            .select("distribution", "version", "is_snapshot", "components", "scan_id", "repository", "commit")
        )

    def inventory(self, wanted: DataFrame | None = None) -> DataFrame:
        """Component rows of every stored version, or of the ``wanted`` pairs ``distribution, version``.

        The partitions to read are looked up first: one for each stored version
        that has components.
        """
        live = self.versions().where("components > 0").select("commit", "distribution", "version")
        if wanted is not None:
            live = live.join(wanted, ["distribution", "version"], "left_semi")
        folders = sorted("/".join([self.components_path, *(_partition_folder(name, row[name])
                                                           for name in ("commit", "distribution", "version"))])
                         for row in live.collect())
        if not folders:
            return self.spark.createDataFrame([], COMPONENTS_SCHEMA)
        return self._read(COMPONENTS_SCHEMA, self.components_path, *folders)

    @staticmethod
    def new_commit() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def store(self, inventory: DataFrame | Callable[[DataFrame], DataFrame], versions: DataFrame,
              commit: str | None = None) -> str:
        """Store ``versions`` (``distribution, version, is_snapshot, scan_id``) with their rows.

        ``inventory`` holds the component rows, or is a function that makes
        those of given ``distribution, version`` pairs, so that no others are
        computed. Versions without rows are stored as empty. The rows are
        written first, then the log rows. Rows are gathered by version before
        they are written, in files of a size that Spark chooses. A version's
        ``repository`` is that of its rows, unless ``versions`` has such a column.
        """
        commit = commit or self.new_commit()
        versions = cut_lineage(versions)
        keys = versions.select("distribution", "version")
        if callable(inventory):
            inventory = inventory(keys)
        rows = inventory.join(keys, ["distribution", "version"], "left_semi").select(*COMPONENT_COLUMNS)
        rows.withColumn("commit", F.lit(commit)).hint("rebalance", F.col("distribution"), F.col("version")) \
            .write.mode("append").partitionBy("commit", "distribution", "version").parquet(self.components_path)
        written = self._read(COMPONENTS_SCHEMA, self.components_path,
                             f"{self.components_path}/{_partition_folder('commit', commit)}")
        counts = written.groupBy("distribution", "version").agg(
            F.count(F.lit(1)).alias("components"), F.max("repository").alias("named"))
        repository = F.col("repository" if "repository" in versions.columns else "named")
        entries = versions.join(counts, ["distribution", "version"], "left").select(
            F.lit(commit).alias("commit"), F.lit(time.time_ns()).alias("seq"),
            "distribution", "version", F.lit("store").alias("action"), "is_snapshot",
            F.coalesce("components", F.lit(0)).cast("bigint").alias("components"), "scan_id",
            repository.alias("repository"),
        )
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        return commit

    def set_aside(self, rejected: DataFrame) -> None:
        """Keep records that cannot be stored, with their errors, in a table of their own."""
        rejected.write.mode("append").parquet(f"{self.root}/rejected")

    def drop(self, versions: DataFrame) -> str:
        """Drop ``versions`` (``distribution, version``) from the stored state."""
        commit = self.new_commit()
        entries = versions.select(
            F.lit(commit).alias("commit"), F.lit(time.time_ns()).alias("seq"),
            "distribution", "version", F.lit("drop").alias("action"),
            F.lit(None).cast("boolean").alias("is_snapshot"), F.lit(0).cast("bigint").alias("components"),
            F.lit(None).cast("bigint").alias("scan_id"), F.lit(None).cast("string").alias("repository"),
        )
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        return commit
