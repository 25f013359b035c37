"""Replaying the run history without a loop over runs.

Runs are ordered by ``(started_at, run_id)``. The ledger before a run holds the
seed ledger's keys plus the URLs of the cleaned rows of every earlier run. A
cleaned row is therefore new exactly when its URL is null, or when the URL is not
in the seed ledger and this run is the first run, in run order, whose cleaned
rows carry it. (Within a run, cleaned URLs are already unique.)

That closed form turns the sequential replay into one shuffle on the URL: a
window takes the earliest run order of every URL, and an anti join (or a left
join with a marker, when counting) against the seed ledger finishes the job.
After cleaning, a URL has at most one row per run, so no URL group can grow with
the size of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from . import clean, ledger
from .ranking import running_total
from .sizing import RUNS_MAX_ROWS, broadcast_if_small

KEY = "job_url"
RUN = "run_id"
RUN_ORDER_COLS = ("started_at", "run_id")


def run_order() -> F.Column:
    """The run order as one comparable value."""
    return F.struct(*[F.col(c) for c in RUN_ORDER_COLS])


def order_value(order: Row) -> F.Column:
    """A run order that was read back, as a value to compare with."""
    return F.struct(F.lit(order["started_at"]).cast("timestamp_ntz").alias("started_at"),
                    F.lit(order["run_id"]).cast("bigint").alias("run_id"))


def with_run_time(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach ``started_at``; rows of runs that are not in ``runs`` are dropped.

    One run can hold a large share of the rows, so a shuffle on ``run_id`` would
    send it to one task. ``runs`` has one small row per run and is broadcast
    after a row-count check; beyond the bound, adaptive execution splits skewed
    partitions of the shuffled join.
    """
    cols = [c for c in df.columns if c != "started_at"]
    times = broadcast_if_small(runs.select(RUN, "started_at"), RUNS_MAX_ROWS)
    return df.select(*cols).join(times, on=RUN, how="inner")


def classify_cleaned(cleaned: DataFrame, runs: DataFrame, seed_keys: DataFrame,
                     key: str = KEY) -> DataFrame:
    """Cleaned rows of every known run, each marked ``is_new``.

    Adds ``started_at``, ``_run_order`` and ``is_new``. ``seed_keys`` is the
    ledger before the first run.
    """
    timed = with_run_time(cleaned, runs).withColumn("_run_order", run_order())
    first = F.min("_run_order").over(Window.partitionBy(key))
    marked = timed.withColumn("_first_order", first)
    seeded = marked.join(ledger.seen_marker(seed_keys, key, "_in_seed"), on=key, how="left")
    is_new = F.col(key).isNull() | (
        F.col("_in_seed").isNull() & (F.col("_run_order") == F.col("_first_order")))
    return seeded.withColumn("is_new", is_new).drop("_first_order", "_in_seed")


def new_rows(cleaned: DataFrame, runs: DataFrame, seed_keys: DataFrame,
             key: str = KEY) -> DataFrame:
    """The published rows of every run: cleaned rows whose URL was never seen.

    Equal to replaying the runs one by one in run order, publishing each run's
    unseen rows and adding their URLs to the ledger.
    """
    timed = with_run_time(cleaned, runs).withColumn("_run_order", run_order())
    marked = timed.withColumn("_first_order", F.min("_run_order").over(Window.partitionBy(key)))
    firsts = marked.where(F.col(key).isNull() | (F.col("_run_order") == F.col("_first_order")))
    return ledger.filter_unseen(firsts.drop("_run_order", "_first_order"), seed_keys, key)


def replay(hits: DataFrame, runs: DataFrame, seed_keys: DataFrame, key: str = KEY) -> DataFrame:
    """Clean every run and return the rows each run publishes (with ``started_at``)."""
    return new_rows(clean.clean_runs(hits, key=key), runs, seed_keys, key)


def run_summary(classified: DataFrame, runs: DataFrame, seed_keys: DataFrame,
                key: str = KEY) -> DataFrame:
    """One row per run of ``runs``: ledger sizes and row counts of its comparison.

    Columns: run_id, started_at, ledger_before, total_rows, already_seen,
    new_rows, keys_added, ledger_after. Ledger sizes count distinct keys; the
    other counts are rows. The keys added before each run are a running total
    in run order (:func:`freshet.operators.ranking.running_total`).
    """
    per_run = classified.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_new")).alias("new_rows"),
        F.count_if(F.col("is_new") & F.col(key).isNotNull()).alias("keys_added"),
    )
    seed_size = ledger.distinct_keys(seed_keys, key).agg(F.count(F.lit(1))).scalar()
    zero = F.lit(0).cast("bigint")
    joined = (runs.select(RUN, "started_at")
              .join(per_run, on=RUN, how="left")
              .select(RUN, "started_at",
                      F.coalesce("total_rows", zero).alias("total_rows"),
                      F.coalesce("new_rows", zero).alias("new_rows"),
                      F.coalesce("keys_added", zero).alias("keys_added")))
    earlier = running_total(joined, [F.col("started_at").asc(), F.col(RUN).asc()],
                            "keys_added", "_earlier_keys")
    ledger_before = (seed_size + F.col("_earlier_keys")).cast("bigint")
    return (earlier
            .withColumn("ledger_before", ledger_before).drop("_earlier_keys")
            .withColumn("already_seen", F.col("total_rows") - F.col("new_rows"))
            .withColumn("ledger_after", F.col("ledger_before") + F.col("keys_added")))


def first_publication(published: DataFrame, key: str = KEY) -> DataFrame:
    """The run (and start time) that published each non-null URL."""
    return published.where(F.col(key).isNotNull()).select(key, RUN, "started_at")


def ledger_through(cleaned: DataFrame, runs: DataFrame, seed_keys: DataFrame,
                   through_order: F.Column, key: str = KEY) -> DataFrame:
    """Distinct ledger keys after the runs whose order is at most ``through_order``."""
    timed = with_run_time(cleaned, runs).where(run_order() <= through_order)
    return ledger.union_keys(seed_keys, timed, key=key)
