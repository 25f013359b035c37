"""Readers for the collector's Parquet tables.

Every table lives at ``{root}/{name}.parquet``. Columns are selected by the
operators that use them, so Parquet column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HITS = "search_hits"
RUNS = "search_runs"
REQUESTS = "search_requests"
TITLES = "search_titles"
LOCATIONS = "search_locations"
SITES = "job_sites"
POSTINGS = "job_postings"
SEEN = "seen_ledger"
SNAPSHOTS = "snapshot_files"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the collector's folder."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).hits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def hits(self) -> DataFrame:
        return self.read(HITS)

    @property
    def runs(self) -> DataFrame:
        return self.read(RUNS)

    @property
    def requests(self) -> DataFrame:
        return self.read(REQUESTS)

    @property
    def titles(self) -> DataFrame:
        return self.read(TITLES)

    @property
    def locations(self) -> DataFrame:
        return self.read(LOCATIONS)

    @property
    def sites(self) -> DataFrame:
        return self.read(SITES)

    @property
    def postings(self) -> DataFrame:
        return self.read(POSTINGS)

    @property
    def seen(self) -> DataFrame:
        return self.read(SEEN)

    @property
    def snapshots(self) -> DataFrame:
        return self.read(SNAPSHOTS)
