"""Stateful collector runs: rows, ledger, repeats and recovery."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from freshet.plans import collector, history, searching, snapshots
from freshet.sources.tables import Tables
from tests.oracle import assert_same, spark_rows

PUBLISH_LAST_RUN_SQL = f"""
WITH {history.PUBLISHED_CTE}
SELECT {history.HIT_COLUMNS_SQL} FROM published
WHERE run_id = (SELECT run_id FROM search_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
"""


@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_publish_run(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(collector.publish_run(spark, root), root, PUBLISH_LAST_RUN_SQL)


@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_replay_writes_history(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(collector.replay_run_history(spark, root), root, history.REPLAY_RUN_HISTORY_SQL)
    assert collector.published_once_check(spark, root).count() == 0


@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_ledger_jobs(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(collector.advance_ledger(spark, root), root, history.LEDGER_AFTER_LAST_RUN_SQL)
    assert_same(collector.upsert_ledger_keys(spark, root), root,
                history.LEDGER_KEYS_WITH_FIRST_RUN_SQL)
    assert_same(collector.ledger_compaction(spark, root), root,
                history.LEDGER_KEYS_WITH_FIRST_RUN_SQL)


def test_repeated_run_gives_same_rows_and_ledger(spark, sf_mid):
    state_dir = tempfile.mkdtemp(prefix="collector-")
    first = spark_rows(collector.publish_run(spark, sf_mid, state_path=state_dir))[1]
    keys_1 = sorted(r.job_url for r in collector.CollectorState(spark, state_dir)
                    .ledger.keys().collect())
    again = spark_rows(collector.publish_run(spark, sf_mid, state_path=state_dir))[1]
    keys_2 = sorted(r.job_url for r in collector.CollectorState(spark, state_dir)
                    .ledger.keys().collect())
    assert sorted(first, key=repr) == sorted(again, key=repr)
    assert keys_1 == keys_2


@pytest.mark.parametrize("stop_after", ["nothing", "raw", "new", "piece"])
def test_resume_after_partial_writes(spark, sf_mid, stop_after):
    t = Tables(spark, sf_mid)
    run = collector.interrupted_run_id(t.runs)
    unbroken_dir = tempfile.mkdtemp(prefix="unbroken-")
    unbroken = spark_rows(collector.publish_run(spark, sf_mid, run_id=run,
                                                state_path=unbroken_dir))[1]
    state = collector.CollectorState(spark, tempfile.mkdtemp(prefix="stopped-"))
    collector.seed_history(state, t, collector.earlier_runs(t.runs, run))
    hits = t.hits.where(F.col("run_id") == run).select(*collector.HIT_COLUMNS)
    # The stopped attempt: its writes are made up from the run's own hits.
    if stop_after in ("raw", "new", "piece"):
        hits.write.mode("overwrite").parquet(state.raw_path(run))
    if stop_after in ("new", "piece"):
        hits.limit(3).write.mode("overwrite").parquet(state.new_path(run))
    if stop_after == "piece":
        hits.select("job_url").where(F.col("job_url").isNotNull()).limit(50) \
            .write.mode("overwrite").parquet(state.ledger.piece_path(run))
    retried, found = collector.resume(state, t, run)
    assert not found.complete
    assert sorted(spark_rows(retried)[1], key=repr) == sorted(unbroken, key=repr)
    unbroken_keys = collector.CollectorState(spark, unbroken_dir).ledger.keys()
    assert sorted(unbroken_keys.collect()) == sorted(state.ledger.keys().collect())


def test_run_with_no_hits_fails(spark, sf_small):
    t = Tables(spark, sf_small)
    state = collector.CollectorState(spark, tempfile.mkdtemp(prefix="empty-"))
    with pytest.raises(ValueError):
        collector.publish(state, t, 123456789)


@pytest.mark.parametrize("hours", [24, 168])
def test_daily_and_weekly_runs(spark, sf_mid, hours):
    got, _ = collector.collector_run(spark, sf_mid, hours)
    snap = searching.search_to_raw_snapshot(spark, sf_mid, hours=hours).drop("newest_rank")
    keys = {r.job_url for r in snapshots.rebuilt_keys(Tables(spark, sf_mid)).collect()}
    want = [r for r in spark_rows(snap)[1] if r[6] is None or r[6] not in keys]
    assert sorted(spark_rows(got)[1], key=repr) == sorted(want, key=repr)


def test_run_without_hits_writes_nothing(spark, sf_small, tmp_path):
    state_dir = tmp_path / "state"
    with pytest.raises(ValueError):
        collector.publish_run(spark, sf_small, run_id=987654321, state_path=str(state_dir))
    assert not state_dir.exists() or not any(state_dir.iterdir())


def test_run_reports(spark, sf_mid):
    got, report = collector.collector_run(spark, sf_mid, 168)
    counts = report["cleaning"].first()
    assert counts.rows_in == counts.duplicates + counts.undated + counts.kept
    assert counts.kept == spark.read.parquet(report["state"] + "/raw").count()
    searches = report["searches"].collect()
    assert len(searches) == 36 and {r.status for r in searches} <= {"found", "empty"}
    assert sum(r.hits for r in searches) == counts.rows_in
    ranks = [r.newest_rank for r in report["preview"].collect()]
    assert sorted(ranks) == list(range(1, min(10, counts.kept) + 1))


def test_runs_that_share_a_state_folder(spark, sf_mid, tmp_path):
    state, day = str(tmp_path), dt.timedelta(days=1)
    as_of = searching.DEFAULT_AS_OF - day
    first = collector.run_last_week(spark, sf_mid, as_of, state).collect()
    again = collector.run_last_week(spark, sf_mid, as_of, state).collect()
    assert first and sorted(first, key=repr) == sorted(again, key=repr)
    published = {r.job_url for r in first if r.job_url is not None}
    for job, time in ((collector.run_last_day, as_of), (collector.run_last_week, as_of + day)):
        urls = {r.job_url for r in job(spark, sf_mid, time, state).collect()}
        assert not urls & published
        published |= urls - {None}


def test_next_run_leaves_earlier_pieces(spark, sf_small, tmp_path):
    runs = [r.run_id for r in Tables(spark, sf_small).runs.orderBy("started_at", "run_id").collect()]

    def pieces():
        return {str(p) for p in (tmp_path / "ledger" / "runs").rglob("*.parquet")}

    collector.publish_run(spark, sf_small, runs[-2], str(tmp_path))
    before = pieces()
    got = collector.publish_run(spark, sf_small, runs[-1], str(tmp_path))
    assert before < pieces()
    assert_same(got, sf_small, PUBLISH_LAST_RUN_SQL)


def test_last_run_without_new_rows(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    last = collector.last_run_id(t.runs)
    t.runs.write.parquet(f"{tmp_path}/search_runs.parquet")
    t.seen.write.parquet(f"{tmp_path}/seen_ledger.parquet")
    t.hits.where(F.col("run_id") != last).write.parquet(f"{tmp_path}/search_hits.parquet")
    merged = collector.upsert_ledger_keys(spark, str(tmp_path)).collect()
    assert merged and last not in {r.run_id for r in merged}
    assert {r.job_url for r in merged} == {
        r.job_url for r in collector.advance_ledger(spark, str(tmp_path)).collect()}
