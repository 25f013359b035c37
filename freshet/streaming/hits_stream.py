"""The collector as a Structured Streaming job over landed hits.

Hits arrive as files in any grouping and order, late rows included. Each
micro-batch (``foreachBatch``) does three things with durable Parquet state
below one folder:

1. lands its rows in ``landed/run_id=R/batch_id=B/``; the batch's own
   partitions are overwritten, so a batch replayed after a failure lands once;
2. re-cleans only the runs the batch touched (the landed table is read with
   partition pruning on ``run_id``) into ``cleaned/run_id=R/``;
3. republishes only the runs from the earliest touched run on (in run order):
   their cleaned rows are compared with the ledger before that run (the seed
   plus the ledger pieces of earlier runs, which cannot change) using the
   closed-form replay (every URL is published by the first run whose cleaned
   rows carry it), and ``published/run_id=R/`` and the ledger pieces of those
   runs are replaced.

Late rows usually belong to recent runs, so a batch costs the size of the runs
it touches plus one anti join with the ledger's keys, not the whole history.

The checkpoint records which files each batch read, so a restart neither loses
nor repeats a file, and the state after the last batch equals the batch replay
of everything landed. A non-null URL is published at most once in every
version of ``published/``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..operators import clean, history
from ..sources.layout import exists, write_partitioned
from ..sources.ledger_store import LedgerStore
from ..plans.common import HIT_COLUMNS


@dataclass
class HitStreamState:
    spark: SparkSession
    path: str

    @property
    def landed(self) -> str:
        return f"{self.path}/landed"

    @property
    def cleaned(self) -> str:
        return f"{self.path}/cleaned"

    @property
    def published(self) -> str:
        return f"{self.path}/published"

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"


def hits_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Landed hit files of ``folder`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class HitStreamJob:
    """Keeps the cleaned and published state of a stream of landed hits."""

    def __init__(self, state: HitStreamState, runs: DataFrame, seed_keys: DataFrame,
                 schema: StructType):
        self.state = state
        self.runs = runs.select("run_id", "started_at")
        self.seed_keys = seed_keys
        self.schema = schema
        self.ledger = LedgerStore(state.spark, f"{state.path}/ledger")
        self._started = False

    def _start(self) -> None:
        """Create the seed ledger and empty tables once; a restart keeps them."""
        if self._started:
            return
        spark = self.state.spark
        if not self.ledger.has_seed():
            empty = spark.createDataFrame([], self.schema)
            for path in (self.state.cleaned, self.state.published):
                empty.write.mode("append").partitionBy("run_id").parquet(path)
            self.ledger.write_seed(self.seed_keys)
        self._started = True

    def _landed(self) -> DataFrame:
        spark = self.state.spark
        schema = StructType([*self.schema.fields, StructField("batch_id", LongType())])
        return spark.read.schema(schema).parquet(self.state.landed)

    def _read(self, path: str) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("is_hit", BooleanType())])
        return self.state.spark.read.schema(schema).parquet(path).where("is_hit").drop("is_hit")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._start()
        rows = batch.select(*HIT_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitioned(rows, self.state.landed, ("run_id", "batch_id"), ("job_url",))
        known = batch.select("run_id").where(F.col("run_id").isNotNull())
        touched = [r["run_id"] for r in known.distinct().collect()]
        if not touched:
            return
        landed = self._landed().where(F.col("run_id").isin(touched)).drop("batch_id")
        self._replace(self.state.cleaned, clean.clean_runs(landed), touched)
        first = (self.runs.where(F.col("run_id").isin(touched))
                 .select(F.min(history.run_order()).alias("o")).first()["o"])
        if first is None:
            return
        self._republish_from(first)

    def _republish_from(self, first: Row) -> None:
        """Recompute the published rows and ledger pieces of every run from ``first`` on.

        Earlier runs are unchanged; their pieces plus the seed are the ledger the
        later runs are compared with.
        """
        order = history.run_order()
        first_lit = history.order_value(first)
        later = self.runs.where(order >= first_lit)
        earlier = self.runs.where(order < first_lit).select("run_id")
        later_ids = [r["run_id"] for r in later.select("run_id").collect()]
        cleaned = self._read(self.state.cleaned).where(F.col("run_id").isin(later_ids))
        before = self.ledger.seed().unionByName(
            self.ledger.pieces().join(earlier, "run_id", "left_semi").select("job_url"))
        self._replace(self.state.published, history.new_rows(cleaned, later, before), later_ids)
        now = self._read(self.state.published).where(F.col("run_id").isin(later_ids))
        self.ledger.write_pieces(now, later)

    def _replace(self, path: str, rows: DataFrame, run_ids: list[int]) -> None:
        """Replace the partitions of all these runs, also of those that have no rows any more.

        Every partition gets one row that isn't a hit; readers leave it out.
        """
        marks = self.state.spark.createDataFrame([(r,) for r in run_ids], "run_id bigint")
        rows = (rows.select(*HIT_COLUMNS).withColumn("is_hit", F.lit(True))
                .unionByName(marks.withColumn("is_hit", F.lit(False)), allowMissingColumns=True))
        write_partitioned(rows, path, ("run_id",), ("job_url",))

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop (restartable)."""
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.state.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def cleaned_rows(self) -> DataFrame:
        return self._read(self.state.cleaned)

    def published_rows(self) -> DataFrame:
        return self._read(self.state.published)


def new_counts_by_site(published: DataFrame) -> DataFrame:
    """Running count of published rows per board, from the durable published state."""
    return published.groupBy("site").agg(F.count(F.lit(1)).alias("new_rows"))
