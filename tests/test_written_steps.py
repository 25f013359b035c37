"""What jobs write besides their result: reports, statuses and the snapshots of runs without news."""

from types import SimpleNamespace

import pytest

from freshet.plans import collector, searching, snapshots
from freshet.sources.snapshots import read_snapshot_file
from freshet.sources.tables import Tables, read_table


def test_search_stage_writes_snapshot_and_report(spark, sf_small, tmp_path):
    path = str(tmp_path / "state")
    got = searching.search_to_raw_snapshot(spark, sf_small, hours=168, state_path=path)
    assert spark.read.parquet(f"{path}/raw").count() == got.count()
    counts = spark.read.parquet(f"{path}/report/cleaning").first()
    assert counts["kept"] == got.count() == counts["rows_in"] - counts["duplicates"] - counts["undated"]
    searches = spark.read.parquet(f"{path}/report/searches")
    assert searches.count() == searching.grid(Tables(spark, sf_small)).count()
    assert {r["newest_rank"] for r in spark.read.parquet(f"{path}/report/preview").collect()} == set(range(1, min(10, got.count()) + 1))


def test_search_stage_writes_nothing_without_a_match(spark, sf_small, tmp_path):
    for name in ("job_postings", "job_sites", "search_titles", "search_locations"):
        table = read_table(spark, sf_small, name)
        (table.limit(0) if name == "job_postings" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="no search matched"):
        searching.search_to_raw_snapshot(spark, str(tmp_path), state_path=str(tmp_path / "state"))
    assert not (tmp_path / "state").exists()


def test_file_jobs_write_their_reports(spark, odd_root, tmp_path):
    status = snapshots.snapshot_file_status(spark, odd_root, str(tmp_path / "status"))
    bad = spark.read.parquet(str(tmp_path / "status" / "quarantine"))
    assert bad.count() == status.where("status != 'ok'").count()

    keys = snapshots.rebuild_seen_ledger(spark, odd_root, str(tmp_path / "rebuilt"))
    sources = spark.read.parquet(str(tmp_path / "rebuilt" / "key_sources"))
    assert sources.where("kind = 'total'").first()["url_keys"] == keys.count()

    new = snapshots.filter_latest_raw(spark, odd_root, str(tmp_path / "filtered"))
    report = spark.read.parquet(str(tmp_path / "filtered" / "report")).first()
    assert report["new"] == new.count() == report["total"] - report["already_seen"]


def test_a_run_with_nothing_new_gets_an_empty_snapshot(spark, sf_small, tmp_path):
    tables = Tables(spark, sf_small)
    hits = tables.hits.where("job_url is not null")
    t = SimpleNamespace(hits=hits, runs=tables.runs, seen=hits.select("job_url").distinct())
    state = collector.CollectorState(spark, str(tmp_path))
    assert collector.replay_into(state, t).count() == 0
    for run in t.runs.collect():
        assert spark.read.parquet(state.new_path(run["run_id"])).count() == 0


def test_reading_a_file_leaves_out_its_namesakes(spark, tmp_path):
    (tmp_path / "old").mkdir()
    # Made-up snapshot files of one row each.
    (tmp_path / "jobs_1.csv").write_text("job_url,title\nhttps://board.test/1,Cook\n")
    (tmp_path / "old" / "jobs_1.csv").write_text("job_url,title\nhttps://board.test/2,Baker\n")
    assert [r["title"] for r in read_snapshot_file(spark, str(tmp_path / "jobs_1.csv")).collect()] == ["Cook"]
