"""Streams over split and reordered copies of the tables, with a restart."""

import csv
import datetime as dt
import io
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from freshet.functions.columns import NA_TOKENS
from freshet.plans import cleaning, history
from freshet.plans.common import HIT_COLUMNS
from freshet.sources import snapshots as snap
from freshet.sources.snapshots import SNAPSHOT_COLUMNS
from freshet.sources.tables import Tables
from freshet.streaming.hits_stream import (HitStreamJob, HitStreamState, hits_stream,
                                           new_counts_by_site)
from tests.oracle import assert_same


def split_hits(spark, root, folder, parts=4):
    """Land the hits as several files in a scrambled order (late rows included)."""
    hits = Tables(spark, root).hits.select(*HIT_COLUMNS)
    bucket = F.abs(F.xxhash64("request_id", "row_pos")) % parts
    for b in [2, 0, 3, 1][:parts]:
        hits.where(bucket == b).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_hit_stream_equals_batch_replay(spark, request, scale):
    root = request.getfixturevalue(scale)
    t = Tables(spark, root)
    schema = t.hits.select(*HIT_COLUMNS).schema
    landing = tempfile.mkdtemp(prefix="landing-")
    split_hits(spark, root, landing)
    state = HitStreamState(spark, tempfile.mkdtemp(prefix="hit-stream-"))
    job = HitStreamJob(state, t.runs, t.seen, schema)
    job.run(hits_stream(spark, landing, schema, files_per_batch=1))
    # A restart on the same checkpoint must neither lose nor repeat a file.
    job.run(hits_stream(spark, landing, schema, files_per_batch=1))
    assert_same(job.published_rows().select(*HIT_COLUMNS), root, history.REPLAY_RUN_HISTORY_SQL)
    assert_same(job.cleaned_rows().select(*HIT_COLUMNS), root, cleaning.CLEAN_HITS_SQL)
    assert_same(new_counts_by_site(job.published_rows()), root, history.NEW_BY_SITE_SQL)


def test_restart_picks_up_new_files(spark, sf_mid):
    t = Tables(spark, sf_mid)
    schema = t.hits.select(*HIT_COLUMNS).schema
    landing = tempfile.mkdtemp(prefix="landing-")
    hits = t.hits.select(*HIT_COLUMNS)
    early = hits.where(F.col("run_id") != 2)
    early.coalesce(2).write.mode("append").parquet(landing)
    state = HitStreamState(spark, tempfile.mkdtemp(prefix="hit-stream-"))
    job = HitStreamJob(state, t.runs, t.seen, schema)
    job.run(hits_stream(spark, landing, schema, files_per_batch=1))
    hits.where(F.col("run_id") == 2).coalesce(1).write.mode("append").parquet(landing)
    job.run(hits_stream(spark, landing, schema, files_per_batch=1))
    assert_same(job.published_rows().select(*HIT_COLUMNS), sf_mid, history.REPLAY_RUN_HISTORY_SQL)


def _read(content):
    if content == "":
        return None
    recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    header, data = recs[0], recs[1:]
    if any(len(r) > len(header) for r in data) or "job_url" not in header:
        return None
    return [{h: (None if v in NA_TOKENS else v) for h, v in zip(header, r)} for r in data]


def test_late_earlier_run_takes_over_a_url(spark, sf_small):
    schema = Tables(spark, sf_small).hits.select(*HIT_COLUMNS).schema
    # Two made-up runs; run 2 started first, so its copy of the URL wins once it lands.
    runs = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2)), (2, dt.datetime(2026, 3, 1))],
        "run_id bigint, started_at timestamp_ntz")
    seed = spark.createDataFrame([("https://jobs.invalid/seen",)], "job_url string")

    def hit(run_id, url, pos):
        row = {c: None for c in HIT_COLUMNS}
        row.update(run_id=run_id, request_id=run_id * 10, title_idx=0, location_idx=0,
                   row_pos=pos, search_title="t", search_location="l", site="indeed",
                   job_url=url, date_posted=dt.date(2026, 3, 1),
                   fetched_at=dt.datetime(2026, 3, 3))
        return tuple(row[c] for c in HIT_COLUMNS)

    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([hit(1, "https://jobs.invalid/a", 0)], schema) \
        .write.mode("append").parquet(landing)
    state = HitStreamState(spark, tempfile.mkdtemp(prefix="hit-stream-"))
    job = HitStreamJob(state, runs, seed, schema)
    job.run(hits_stream(spark, landing, schema, files_per_batch=1))
    assert [r.run_id for r in job.published_rows().collect()] == [1]
    spark.createDataFrame([hit(2, "https://jobs.invalid/a", 0)], schema) \
        .write.mode("append").parquet(landing)
    job.run(hits_stream(spark, landing, schema, files_per_batch=1))
    assert [r.run_id for r in job.published_rows().collect()] == [2]
    assert sorted(r.run_id for r in job.ledger.pieces().collect()) == [2]


def test_late_undated_first_copy_empties_its_run(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    hit = t.hits.where("job_url is not null and date_posted is not null").limit(1)
    hit = spark.createDataFrame(hit.collect(), t.hits.schema).withColumn("row_pos", F.lit(5))
    job = HitStreamJob(HitStreamState(spark, str(tmp_path)), t.runs, t.seen.limit(0), t.hits.schema)
    job.process(hit, 0)
    assert job.cleaned_rows().count() == job.published_rows().count() == job.ledger.pieces().count() == 1
    first = hit.withColumns({"row_pos": F.lit(1), "date_posted": F.lit(None).cast("date")})
    job.process(first, 1)
    assert job.cleaned_rows().count() == job.published_rows().count() == job.ledger.pieces().count() == 0
