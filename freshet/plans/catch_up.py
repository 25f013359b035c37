"""The daily collector over a period of days, as one job instead of one run a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clean, search
from ..operators.ledger import filter_unseen
from ..session import new_state_dir
from ..sources.layout import write_partitioned
from ..sources.tables import Tables
from . import searching, snapshots
from .collector import CollectorState

#: Microseconds of a day.
DAY = 86_400_000_000


def daily_answers(t: Tables, first: dt.datetime, last: dt.datetime, hours: int, cap: int) -> DataFrame:
    """The cleaned answers of every day from ``first`` to ``last``, with their ``as_of``.

    A posting takes part on the days whose lookback holds its listing time, so its days follow
    from that time alone; without one, it takes part on all days.
    """
    start, days = search.as_of_literal(first), (last - first).days + 1
    listed = F.timestamp_diff("MICROSECOND", start, F.col("listed_at"))
    since = F.greatest(F.lit(0), F.coalesce(F.floor(listed / DAY) + 1, F.lit(0)))
    until = F.least(F.lit(days - 1), F.coalesce(F.floor((listed + hours * (DAY // 24)) / DAY), F.lit(days - 1)))
    numbers = F.when(since <= until, F.sequence(since.cast("int"), until.cast("int")))
    matched = search.match_searches(search.filter_sites(t.postings, t.sites), searching.grid(t))
    asked = matched.withColumn("day", F.explode(numbers)).withColumn("as_of", start + F.make_dt_interval(days=F.col("day"))).drop("day")
    hits = search.cap_newest(asked, cap, by=("as_of", "title_idx", "location_idx", "site"))
    return clean.drop_undated(clean.keep_first(hits, within=("as_of",), order_by=search.search_arrival()))


def catch_up_days(spark: SparkSession, root: str, first: dt.datetime = dt.datetime(2026, 1, 6),
                  last: dt.datetime = searching.DEFAULT_AS_OF, hours: int = 24,
                  cap: int = searching.DEFAULT_CAP, state_path: str | None = None) -> DataFrame:
    """Publish every posting on the first day of a period that finds it, as daily runs would.

    Writes each matched day's raw snapshot, its new-postings snapshot and its ledger piece. With
    the ``state_path`` of an earlier period, what that one published isn't published again; a
    repeated period replaces what it wrote and gives the same rows.
    """
    t = Tables(spark, root)
    state = CollectorState(spark, state_path or new_state_dir(spark, "catch-up"))
    if not state.ledger.has_seed():
        state.ledger.write_seed(snapshots.rebuilt_keys(t))
    run_id = F.date_format("as_of", "yyyyMMddHHmm").cast("bigint") * 10_000 + hours
    columns = ("run_id", "as_of", *searching.ANSWER_COLUMNS)
    cleaned = daily_answers(t, first, last, hours, cap).withColumn("run_id", run_id).select(*columns)
    write_partitioned(cleaned, f"{state.path}/raw", ("run_id",), ("job_url",))

    start, end = search.as_of_literal(first), search.as_of_literal(last)
    raw = spark.read.schema(cleaned.schema).parquet(f"{state.path}/raw").where(F.col("as_of").between(start, end))
    runs = raw.select("run_id").distinct()
    known = state.ledger.keys(before_runs=state.ledger.known_runs().join(runs, "run_id", "left_anti"), distinct=False)
    earliest = F.min("as_of").over(Window.partitionBy("job_url"))
    dated = raw.where("job_url is not null").withColumn("earliest", earliest).where("as_of = earliest").drop("earliest")
    new = filter_unseen(dated, known).unionByName(raw.where("job_url is null"))
    write_partitioned(new.select(*columns), f"{state.path}/new", ("run_id",), ("job_url",))

    published = spark.read.schema(cleaned.schema).parquet(f"{state.path}/new").where(F.col("as_of").between(start, end))
    # A day on which everything was known has an empty snapshot; it replaces that of an earlier attempt.
    kept = published.join(new.select("run_id").distinct(), "run_id", "left_semi")
    state.write_idle(runs.join(new.select("run_id").distinct(), "run_id", "left_anti"), cleaned.schema)
    state.ledger.write_pieces(kept.select("job_url", "run_id"), runs)
    state.ledger.mark_written(runs, published=True)
    return published.select("as_of", *searching.ANSWER_COLUMNS)
