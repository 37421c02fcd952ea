"""Readers for the raw input tables of the catalog.

Each table is one Parquet dataset ``{root}/{name}.parquet``. Only the columns an
operator selects are read: Parquet column pruning and filter pushdown apply to
every reader here because nothing is decoded eagerly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "tree_files",
    "manifest_docs",
    "repo_tags",
    "doc_pages",
    "spell_report",
    "run_requests",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """Lazy handles on the raw tables of one input folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def tree_files(self) -> DataFrame:
        return self.table("tree_files")

    @property
    def manifest_docs(self) -> DataFrame:
        return self.table("manifest_docs")

    @property
    def repo_tags(self) -> DataFrame:
        return self.table("repo_tags")

    @property
    def doc_pages(self) -> DataFrame:
        return self.table("doc_pages")

    @property
    def spell_report(self) -> DataFrame:
        return self.table("spell_report")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")
