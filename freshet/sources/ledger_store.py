"""The seen-URL ledger as a Parquet table of per-run pieces.

Layout below the store's root:

* ``seed/``            keys known before the first run (``run_id`` null)
* ``runs/run_id=N/``   the keys run ``N`` added; written once per run
* ``manifest/``        a row per run whose piece is written, added last; ``published`` tells
                       whether its new-postings snapshot is written too. A row without a
                       run says that the seed is written

A run's piece is written by overwriting exactly its own partition folder, so a
retried run replaces, never duplicates, its entries; the manifest entry is
written after the piece and marks the run complete. Earlier pieces are never
rewritten. Readers union the seed and all pieces; compaction writes a new store
and leaves the old one readable until callers switch to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layout import exists, write_partitioned

KEY = "job_url"
PIECE_SCHEMA = "job_url string"
ENTRY_SCHEMA = "job_url string, run_id bigint"
MANIFEST_SCHEMA = "run_id bigint, keys bigint, published boolean, completed_at timestamp_ntz"


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def seed_path(self) -> str:
        return f"{self.root}/seed"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def piece_path(self, run_id: int) -> str:
        return f"{self.runs_path}/run_id={int(run_id)}"

    # writing ---------------------------------------------------------------

    def write_seed(self, keys: DataFrame) -> None:
        """Write the keys known before the first run (distinct, non-null).

        The manifest entry comes last: a seed without it was cut off and is written again.
        """
        self._ensure_runs_folder()
        (keys.select(KEY).where(F.col(KEY).isNotNull()).distinct()
         .write.mode("overwrite").parquet(self.seed_path))
        entry = [(None, self.seed().count(), False, dt.datetime.now())]
        (self.spark.createDataFrame(entry, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))

    def has_seed(self) -> bool:
        """Whether the seed was written to its end."""
        return (exists(self.spark, self.manifest_path)
                and self._manifest().where("run_id is null").limit(1).count() > 0)

    def _ensure_runs_folder(self) -> None:
        empty = self.spark.createDataFrame([], ENTRY_SCHEMA)
        empty.write.mode("append").partitionBy("run_id").parquet(self.runs_path)
        self.spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").parquet(
            self.manifest_path)

    def write_piece(self, run_id: int, keys: DataFrame) -> None:
        """Write run ``run_id``'s added keys (replacing an earlier attempt), then
        mark the run complete. An empty piece is written too."""
        piece = keys.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        piece.write.mode("overwrite").parquet(self.piece_path(run_id))
        written = self.spark.read.schema(PIECE_SCHEMA).parquet(self.piece_path(run_id))
        self.mark_complete(run_id, written.count())

    def write_pieces(self, entries: DataFrame, runs: DataFrame) -> None:
        """Write the pieces of all ``runs`` at once from ``(job_url, run_id)`` rows.

        Every piece also gets a null key, which readers leave out. A run without keys thus
        has a piece too, which replaces what an earlier attempt wrote.
        """
        keys = entries.select(KEY, "run_id").where(F.col(KEY).isNotNull())
        empty = runs.select(F.lit(None).cast("string").alias(KEY), "run_id")
        write_partitioned(keys.unionByName(empty), self.runs_path, ("run_id",), (KEY,))

    def mark_complete(self, run_id: int, keys: int) -> None:
        now = dt.datetime.now()
        self.spark.createDataFrame([(int(run_id), int(keys), True, now)], MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.manifest_path)

    def mark_written(self, runs: DataFrame, published: bool) -> None:
        """Manifest entries for many runs whose pieces are written."""
        counts = self.pieces().groupBy("run_id").agg(F.count(F.lit(1)).alias("keys"))
        (runs.select("run_id").join(counts, "run_id", "left")
         .select(F.col("run_id").cast("bigint"),
                 F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
                 F.lit(published).alias("published"),
                 F.localtimestamp().cast("timestamp_ntz").alias("completed_at"))
         .write.mode("append").parquet(self.manifest_path))

    # reading ---------------------------------------------------------------

    def seed(self) -> DataFrame:
        return self.spark.read.schema(PIECE_SCHEMA).parquet(self.seed_path)

    def pieces(self) -> DataFrame:
        pieces = self.spark.read.schema(ENTRY_SCHEMA).parquet(self.runs_path)
        return pieces.where(F.col(KEY).isNotNull())

    def entries(self) -> DataFrame:
        """``(job_url, run_id)`` for every key; seed keys carry a null run."""
        seed = self.seed().withColumn("run_id", F.lit(None).cast("bigint"))
        return seed.unionByName(self.pieces())

    def keys(self, before_runs: DataFrame | None = None, distinct: bool = True,
             except_run: int | None = None) -> DataFrame:
        """The ledger's keys; with ``before_runs``, only the seed and those runs' pieces.

        ``except_run`` leaves out one run's piece: a repeated run isn't held against itself.

        Pieces hold only keys that were new to the ledger, so the union rarely
        repeats a key. Comparisons (anti joins) pass ``distinct=False`` and skip
        the extra shuffle of the whole ledger that de-duplication would cost.
        """
        pieces = self.pieces()
        if before_runs is not None:
            pieces = pieces.join(before_runs.select("run_id"), "run_id", "left_semi")
        if except_run is not None:
            pieces = pieces.where(F.col("run_id") != F.lit(int(except_run)))
        keys = self.seed().unionByName(pieces.select(KEY))
        return keys.distinct() if distinct else keys

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def known_runs(self) -> DataFrame:
        """Runs whose keys the ledger holds."""
        return self._manifest().where("run_id is not null").select("run_id").distinct()

    def completed_runs(self) -> DataFrame:
        """Runs whose keys and new-postings snapshot are both written."""
        return self._manifest().where("published").select("run_id").distinct()


def read_ledger(spark: SparkSession, path: str, required: bool = True,
                fmt: str = "parquet") -> DataFrame:
    """The distinct non-null keys of a one-column ledger file or folder.

    A missing ledger is an error when ``required`` (filtering needs one) and an
    empty ledger otherwise (a rebuild starts from nothing). An unreadable ledger
    is always an error.
    """
    reader = spark.read.schema(PIECE_SCHEMA)
    try:
        df = reader.parquet(path) if fmt == "parquet" else reader.option("header", True) \
            .option("multiLine", True).option("escape", '"').csv(path)
        df.limit(0).collect()
    except Exception as exc:
        if not required and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], PIECE_SCHEMA)
        raise
    return df.where(F.col(KEY).isNotNull()).distinct()
