import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshet.operators import clean
from freshet.operators.ranking import rank_within, running_total
from freshet.plans import cleaning
from tests.oracle import assert_same

CASES = [
    (cleaning.drop_undated, cleaning.DROP_UNDATED_SQL),
    (cleaning.dedup_keep_first, cleaning.DEDUP_KEEP_FIRST_SQL),
    (cleaning.clean_hits, cleaning.CLEAN_HITS_SQL),
    (cleaning.sort_newest, cleaning.SORT_NEWEST_SQL),
    (cleaning.preview_by_run, cleaning.PREVIEW_BY_RUN_SQL),
    (cleaning.preview_newest, cleaning.PREVIEW_NEWEST_SQL),
    (cleaning.cleaning_by_run, cleaning.CLEANING_BY_RUN_SQL),
    (cleaning.cleaning_report, cleaning.CLEANING_REPORT_SQL),
    (cleaning.lost_undated_urls, cleaning.LOST_UNDATED_URLS_SQL),
    (cleaning.null_url_rows_by_run, cleaning.NULL_URL_ROWS_BY_RUN_SQL),
    (cleaning.duplicate_url_report, cleaning.DUPLICATE_URL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def _batch(spark):
    # Hand-made batch in arrival order; the URLs are made up for the test.
    d = dt.date
    rows = [
        (1, "u1", d(2026, 3, 7)),
        (2, "u2", None),
        (3, "u3", d(2026, 3, 6)),
        (4, None, d(2026, 3, 5)),
        (5, "u2", d(2026, 3, 8)),
        (6, "u3", d(2026, 3, 8)),
        (7, None, d(2026, 3, 8)),
        (8, "U1", d(2026, 3, 8)),
    ]
    df = spark.createDataFrame(rows, "row_pos int, job_url string, date_posted date")
    return df.select(F.lit(0).cast("bigint").alias("run_id"), F.lit(0).alias("title_idx"),
                     F.lit(0).alias("location_idx"), "*")


def test_dedup_runs_before_date_filter(spark):
    cleaned = clean.clean_runs(_batch(spark))
    ranked = clean.with_newest_rank(cleaned).orderBy("newest_rank")
    assert [r.row_pos for r in ranked.collect()] == [8, 1, 3, 4]


def test_missing_date_column_only_dedups(spark):
    df = _batch(spark).drop("date_posted")
    assert clean.clean_runs(df).count() == 5


def test_repartitioning_changes_nothing(spark):
    df = _batch(spark)
    a = sorted(clean.clean_runs(df).collect())
    b = sorted(clean.clean_runs(df.repartition(7)).collect())
    assert a == b


def test_rank_within_spreads_a_hot_group(spark):
    # One group holds most rows; the ranks must still be 1..n in order.
    rows = [(0 if i % 10 else 1 + i % 3, (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    ranked = rank_within(df, ("g",), [F.col("v").desc(), F.col("id").asc()], "r", partitions=7)
    got = {(r.g, r.id): r.r for r in ranked.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(members)})
    assert got == want


def test_concat_results_binds_by_name(spark):
    # Made-up URLs and titles.
    a = spark.createDataFrame([("u1", 1)], "job_url string, n int")
    b = spark.createDataFrame([("x", "u2")], "n string, job_url string")
    c = spark.createDataFrame([("u3", "t")], "job_url string, title string")
    out = clean.concat_results([a, b, c]).orderBy("job_url").collect()
    assert [(r.job_url, r.n, r.title) for r in out] == [("u1", "1", None), ("u2", "x", None),
                                                      ("u3", None, "t")]


def test_running_total_over_slices(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.before for r in running_total(df, [F.col("k").asc()], "v", "before",
                                                 partitions=6).collect()}
    acc, want = 0, {}
    for k, v in rows:
        want[k] = acc
        acc += v
    assert got == want
