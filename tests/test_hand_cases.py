"""Small hand-made cases for the collector's rules, built by the tests themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshet.operators import clean, ledger
from freshet.plans import snapshots as snapshot_jobs
from freshet.sources import snapshots as snap
from freshet.sources.ledger_store import LedgerStore

D = dt.date


@pytest.fixture
def batch(spark):
    # Made-up URLs in arrival order (row_pos); u2's first copy is undated.
    rows = [(1, "u1", D(2026, 3, 7)), (2, "u2", None), (3, "u3", D(2026, 3, 6)),
            (4, None, D(2026, 3, 5)), (5, "u2", D(2026, 3, 8)), (6, "u3", D(2026, 3, 8)),
            (7, None, D(2026, 3, 8)), (8, "U1", D(2026, 3, 8))]
    df = spark.createDataFrame(rows, "row_pos int, job_url string, date_posted date")
    return df.select(F.lit(0).cast("bigint").alias("run_id"), F.lit(0).alias("title_idx"),
                     F.lit(0).alias("location_idx"), "*")


def positions(df):
    return sorted(r.row_pos for r in df.collect())


def test_clean_then_filter_then_filter_again(spark, batch, tmp_path):
    cleaned = clean.clean_runs(batch)
    assert positions(cleaned) == [1, 3, 4, 8]
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.write_seed(spark.createDataFrame([("u1",), ("u9",)], "job_url string"))
    new = ledger.filter_unseen(cleaned, store.keys(distinct=False))
    assert positions(new) == [3, 4, 8]
    store.write_piece(1, new)
    assert sorted(r.job_url for r in store.keys().collect()) == ["U1", "u1", "u3", "u9"]
    again = ledger.filter_unseen(cleaned, store.keys(distinct=False))
    assert positions(again) == [4]


def test_unseen_filter_keeps_repeats(spark, batch):
    seed = spark.createDataFrame([("u1",), ("u9",)], "job_url string")
    assert positions(ledger.filter_unseen(batch, seed)) == [2, 3, 4, 5, 6, 7, 8]


def test_unseen_filter_needs_the_key(spark, batch):
    with pytest.raises(ValueError):
        ledger.filter_unseen(batch.drop("job_url"), batch.select("job_url"))


def catalog(spark, files):
    rows = [(i, folder, name, dt.datetime(2026, 1, 1) + dt.timedelta(hours=i), text)
            for i, (folder, name, text) in enumerate(files, start=1)]
    return spark.createDataFrame(
        rows, "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, "
              "content string")


def test_newest_header_only_file_gives_nothing_new(spark, tmp_path):
    # Made-up snapshot files: the newest raw one holds only a header.
    files = [("data/raw", "jobs_24h_2026-01-01_00-00.csv", "job_url,title\nu1,a\n"),
             ("data/raw", "jobs_168h_2026-01-02_00-00.csv", "job_url,title\n")]
    parsed = snap.parse(catalog(spark, files))
    one = snap.latest(parsed, snap.RAW_FOLDER)
    assert one.first().file_name == "jobs_168h_2026-01-02_00-00.csv"
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.write_seed(spark.createDataFrame([("u9",)], "job_url string"))
    published, report = snapshot_jobs.filter_snapshot(spark, one, store, str(tmp_path / "out"), 2)
    assert published.count() == 0 and report == {"total": 0, "already_seen": 0, "new": 0}
    assert sorted(r.job_url for r in store.keys().collect()) == ["u9"]


def test_keyless_file_fails_the_filter(spark):
    files = [("data/raw", "jobs_24h_2026-01-01_00-00.csv", "url,title\nu1,a\n")]
    one = snap.latest(snap.parse(catalog(spark, files)), snap.RAW_FOLDER)
    with pytest.raises(ValueError):
        snap.require_readable(one)
