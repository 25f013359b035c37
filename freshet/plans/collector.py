"""Collector runs that keep state: raw snapshots, new-postings snapshots, ledger.

State lives below one folder (a fresh folder under the session's checkpoint
root unless the caller passes one):

* ``raw/run_id=N/``  the cleaned hits of run N (its raw snapshot)
* ``new/run_id=N/``  the rows run N published (its new-postings snapshot)
* ``answers/``, ``reports/``  what the searches of a run found, and its counts and preview
* ``ledger/``        a :class:`~freshet.sources.ledger_store.LedgerStore`

A run writes its raw snapshot, then its new-postings snapshot, then its ledger
piece, then its manifest entry. Every write replaces exactly the run's own
partition, and the comparison uses only the seed and the pieces of *earlier*
runs, so a retried run gives the same rows and the same ledger whatever the
stopped attempt left behind. Every step reads back what the previous step
wrote, which also cuts the lineage between steps.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import clean, history, ledger, search
from ..session import new_state_dir
from ..sources.layout import exists, write_partitioned
from ..sources.ledger_store import LedgerStore
from ..sources.tables import Tables
from . import history as history_sql
from . import searching, snapshots
from .common import HIT_COLUMNS, last_run_id

# Empty snapshots written at a time.
WRITES = 8


@dataclass
class RunState:
    """What the folder holds for one run before it is (re)published."""
    raw: bool
    new: bool
    piece: bool
    complete: bool


class CollectorState:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = LedgerStore(spark, f"{self.path}/ledger")

    def raw_path(self, run_id: int) -> str:
        return f"{self.path}/raw/run_id={int(run_id)}"

    def new_path(self, run_id: int) -> str:
        return f"{self.path}/new/run_id={int(run_id)}"

    def inspect(self, run_id: int) -> RunState:
        """Detect what an earlier attempt of the run left behind."""
        complete = (self.ledger.completed_runs()
                    .where(F.col("run_id") == F.lit(int(run_id))).limit(1).count() > 0)
        return RunState(raw=exists(self.spark, self.raw_path(run_id)),
                        new=exists(self.spark, self.new_path(run_id)),
                        piece=exists(self.spark, self.ledger.piece_path(run_id)),
                        complete=complete)

    def write_idle(self, idle: DataFrame, schema: StructType) -> None:
        """An empty new-postings snapshot for each of the runs, which published nothing.

        It replaces that of an earlier attempt.
        """
        none = self.spark.createDataFrame([], StructType([x for x in schema if x.name != "run_id"])).coalesce(1)
        paths = [self.new_path(r["run_id"]) for r in idle.select("run_id").collect()]
        with ThreadPoolExecutor(WRITES) as pool:
            list(pool.map(lambda path: none.write.mode("overwrite").parquet(path), paths))

    def read_raw(self, run_id: int, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.raw_path(run_id))

    def read_new(self, run_id: int, schema) -> DataFrame:
        """One run's new-postings partition; a run that published nothing may lack a folder."""
        return self.read_all_new(schema).where(F.col("run_id") == F.lit(int(run_id)))

    def read_all_new(self, schema) -> DataFrame:
        """Every run's new-postings partition, with the declared column types."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/new").select(*schema.names)


def earlier_runs(runs: DataFrame, run_id: int) -> DataFrame:
    """Runs strictly before ``run_id`` in run order (started_at, then run_id)."""
    me = runs.where(F.col("run_id") == F.lit(int(run_id))).select(
        F.struct("started_at", "run_id")).scalar()
    return runs.where(history.run_order() < me)


def seed_history(state: CollectorState, t: Tables, before: DataFrame) -> None:
    """Bring the ledger up to the given earlier runs, reading only the hits of runs it lacks.

    Their pieces come from the closed-form replay (see :mod:`freshet.operators.history`)
    against the pieces of the runs before them, written in one job partitioned by run.
    Where a run landed late, the pieces of the runs after it are worked out again.
    """
    store = state.ledger
    if not store.has_seed():
        store.write_seed(t.seen)
    missing = before.join(store.known_runs(), "run_id", "left_anti")
    first = missing.agg(F.min(history.run_order()).alias("first")).first()["first"]
    if first is None:
        return
    start = history.order_value(first)
    runs = before.where(history.run_order() >= start)
    known = store.keys(before_runs=t.runs.where(history.run_order() < start), distinct=False)
    hits = clean.slim(t.hits).join(runs.select("run_id"), "run_id", "left_semi")
    store.write_pieces(history.replay(hits, runs, known), runs)
    store.mark_written(runs, published=False)


def require_hits(t: Tables, run_id: int) -> DataFrame:
    """The run's hits; raises when there are none (the run failed to collect)."""
    hits = t.hits.where(F.col("run_id") == F.lit(int(run_id)))
    if hits.limit(1).count() == 0:
        raise ValueError(f"run {run_id} has no hits")
    return hits


def publish(state: CollectorState, t: Tables, run_id: int, needs_hits: bool = True) -> DataFrame:
    """Publish run ``run_id``'s never-seen rows; safe to repeat after any crash.

    With ``needs_hits``, raises (writing nothing) when the run has no hits.
    """
    hits = require_hits(t, run_id) if needs_hits else t.hits.where(F.col("run_id") == run_id)
    schema = t.hits.select(*HIT_COLUMNS).schema
    cleaned = clean.clean_runs(hits).select(*HIT_COLUMNS)
    cleaned.write.mode("overwrite").parquet(state.raw_path(run_id))
    raw = state.read_raw(run_id, schema)
    before = earlier_runs(t.runs, run_id)
    new = ledger.filter_unseen(raw, state.ledger.keys(before_runs=before, distinct=False))
    new.drop("run_id").write.mode("overwrite").parquet(state.new_path(run_id))
    published = state.read_new(run_id, schema)
    state.ledger.write_piece(run_id, published)
    return published


def prepare(spark: SparkSession, root: str, run_id: int | None,
            state_path: str | None) -> tuple[CollectorState, Tables, int]:
    t = Tables(spark, root)
    run = last_run_id(t.runs) if run_id is None else int(run_id)
    state = CollectorState(spark, state_path or new_state_dir(spark, "collector"))
    return state, t, run


PUBLISH_RUN_SQL = f"""
WITH {history_sql.PUBLISHED_CTE}
SELECT {history_sql.HIT_COLUMNS_SQL} FROM published
WHERE run_id = (SELECT run_id FROM search_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
"""


def publish_run(spark: SparkSession, root: str, run_id: int | None = None,
                state_path: str | None = None) -> DataFrame:
    """Publish one landed run (default: the last) against the ledger of earlier runs.

    With a ``state_path`` that earlier runs used, only runs the ledger lacks are read.
    """
    state, t, run = prepare(spark, root, run_id, state_path)
    require_hits(t, run)
    seed_history(state, t, earlier_runs(t.runs, run))
    return publish(state, t, run)


def resume(state: CollectorState, t: Tables, run_id: int) -> tuple[DataFrame, RunState]:
    """Retry a run in a state folder that may hold a stopped attempt of it.

    A run already marked complete is not redone: its stored rows are returned.
    Otherwise every write of the run is replaced.
    """
    found = state.inspect(run_id)
    if found.complete:
        return state.read_new(run_id, t.hits.select(*HIT_COLUMNS).schema), found
    return publish(state, t, run_id), found


def interrupted_run_id(runs: DataFrame) -> int:
    """The last run whose ``finished_at`` is null, else the last run."""
    stopped = runs.where(F.col("finished_at").isNull())
    if stopped.limit(1).count() > 0:
        return last_run_id(stopped)
    return last_run_id(runs)


def advance_ledger(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The ledger after one run: earlier ledger plus the run's new non-null keys, if any."""
    state, t, run = prepare(spark, root, run_id, None)
    seed_history(state, t, earlier_runs(t.runs, run))
    publish(state, t, run, needs_hits=False)
    return state.ledger.keys(before_runs=t.runs.where(
        history.run_order() <= t.runs.where(F.col("run_id") == F.lit(run))
        .select(F.struct("started_at", "run_id")).scalar()))


def require_hits_for_every_run(t: Tables) -> None:
    """Stop when a run has no hits (the collector treats that run as failed)."""
    missing = t.runs.select("run_id").join(t.hits.select("run_id").distinct(), "run_id",
                                           "left_anti")
    first = missing.limit(1).collect()
    if first:
        raise ValueError(f"run {first[0]['run_id']} has no hits")


def replay_into(state: CollectorState, t: Tables) -> DataFrame:
    """Publish every run of the history into ``state`` and return what was written.

    Each run gets its new-postings partition and its ledger piece; the results
    equal publishing the runs one at a time in run order.
    """
    state.ledger.write_seed(t.seen)
    published = history.replay(t.hits, t.runs, t.seen).select(*HIT_COLUMNS)
    write_partitioned(published, f"{state.path}/new", ("run_id",), ("job_url",), dynamic=False)
    written = state.read_all_new(published.schema).select(*HIT_COLUMNS)
    state.write_idle(t.runs.join(written.select("run_id").distinct(), "run_id", "left_anti"), published.schema)
    state.ledger.write_pieces(written, t.runs)
    state.ledger.mark_written(t.runs, published=True)
    return written


def replay_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Replay every landed run in order, writing each run's new rows and ledger piece.

    Raises, writing nothing, when a run has no hits.
    """
    t = Tables(spark, root)
    require_hits_for_every_run(t)
    return replay_into(CollectorState(spark, new_state_dir(spark, "replay")), t)


def published_once_check(spark: SparkSession, root: str) -> DataFrame:
    """Validate the written history: no non-null URL published by two runs.

    Returns the offending URLs (none for a correct history) and raises if any.
    """
    state = CollectorState(spark, new_state_dir(spark, "replay-check"))
    written = replay_into(state, Tables(spark, root))
    dupes = (written.where(F.col("job_url").isNotNull()).groupBy("job_url")
             .agg(F.count_distinct("run_id").alias("runs")).where(F.col("runs") >= 2))
    bad = dupes.limit(1).collect()
    if bad:
        raise AssertionError(f"{bad[0]['job_url']} was published by {bad[0]['runs']} runs")
    return dupes


def upsert_ledger_keys(spark: SparkSession, root: str) -> DataFrame:
    """The keyed ledger after merging every run's new keys in order.

    Each run's keys go to that run's own piece, and earlier pieces are never
    rewritten. Merging the last run a second time is a no-op: it is found
    complete in the manifest and skipped.
    """
    t = Tables(spark, root)
    state = CollectorState(spark, new_state_dir(spark, "upsert"))
    replay_into(state, t)
    resume(state, t, last_run_id(t.runs))
    return state.ledger.entries()


def compact(store: LedgerStore, target: str, rows_per_file: int = 5_000_000) -> str:
    """Rewrite a store's seed and pieces into one ``(job_url, run_id)`` table.

    The table is written completely below ``target`` (which must not exist yet)
    and its path is returned; the caller switches readers to it, and the old
    pieces stay readable until then.
    """
    entries = store.entries()
    n = entries.count()
    files = max(1, -(-n // rows_per_file))
    path = f"{target}/compacted"
    entries.repartition(files, "job_url").write.parquet(path)
    return path


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the per-run ledger pieces into one table with the same keys."""
    t = Tables(spark, root)
    state = CollectorState(spark, new_state_dir(spark, "compaction"))
    replay_into(state, t)
    table = compact(state.ledger, f"{state.path}/ledger-compacted")
    current = f"{state.path}/CURRENT"
    spark.createDataFrame([(table,)], "path string").coalesce(1).write.mode("overwrite").text(
        current)
    switched = spark.read.text(current).first()["value"]
    return spark.read.schema("job_url string, run_id bigint").parquet(switched)


def collector_run(spark: SparkSession, root: str, hours: int,
                  as_of: dt.datetime = searching.DEFAULT_AS_OF, cap: int = searching.DEFAULT_CAP,
                  state_path: str | None = None) -> tuple[DataFrame, dict]:
    """One run answered from landed postings: rebuild, search, clean, publish.

    With the ``state_path`` of earlier runs, what those published is not published again.
    The run is known by its time and lookback; repeated, it gives the same rows.

    Order of writes: the rebuilt ledger, the raw snapshot, the new-postings
    snapshot (also when empty), then the run's ledger piece. Raises, writing
    nothing, when no search matches. The report is written below ``reports`` and holds
    DataFrames: each search's hits and status, the cleaning counts, and the ten newest rows.
    """
    t = Tables(spark, root)
    run_id = int(as_of.strftime("%Y%m%d%H%M")) * 10_000 + hours
    grid = searching.grid(t)
    state = CollectorState(spark, state_path or new_state_dir(spark, f"run-{hours}h"))
    hits = searching.answers(t, as_of, hours, cap, f"{state.path}/answers/run_id={run_id}")
    state.ledger.write_seed(snapshots.rebuilt_keys(t))
    cleaned = search.clean_answers(hits).select(*searching.ANSWER_COLUMNS)
    cleaned.write.mode("overwrite").parquet(state.raw_path(run_id))
    raw = state.spark.read.parquet(state.raw_path(run_id))
    new = ledger.filter_unseen(raw, state.ledger.keys(distinct=False, except_run=run_id))
    new.write.mode("overwrite").parquet(state.new_path(run_id))
    published = state.spark.read.parquet(state.new_path(run_id))
    state.ledger.write_piece(run_id, published)
    report = searching.written_report(grid, hits, search.rank_snapshot(raw),
                                      f"{state.path}/reports/run_id={run_id}")
    return published.select(*searching.ANSWER_COLUMNS), {"run_id": run_id, "state": state.path, **report}


def run_last_day(spark: SparkSession, root: str, as_of: dt.datetime = searching.DEFAULT_AS_OF,
                 state_path: str | None = None) -> DataFrame:
    """The daily collector run: searches over the last 24 hours of landed postings."""
    return collector_run(spark, root, 24, as_of, state_path=state_path)[0]


def run_last_week(spark: SparkSession, root: str, as_of: dt.datetime = searching.DEFAULT_AS_OF,
                  state_path: str | None = None) -> DataFrame:
    """The weekly collector run: searches over the last 168 hours of landed postings."""
    return collector_run(spark, root, 168, as_of, state_path=state_path)[0]
