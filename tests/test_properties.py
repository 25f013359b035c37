"""Properties of the replay, checked against a run-by-run replay in plain Python."""

import contextlib
import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freshet.functions.csv_text import split_records
from freshet.operators import clean, history
from freshet.plans import cleaning, snapshots
from freshet.plans import history as history_jobs

SCHEMA = ("run_id bigint, title_idx int, location_idx int, row_pos int, request_id bigint, "
          "job_url string, date_posted date")

# Small made-up hit tables: few URLs so that copies, repeats and null URLs are common.
urls = st.sampled_from([None, "u1", "u2", "u3", "U1", "u1 "])
dates = st.sampled_from([None, dt.date(2026, 1, 1), dt.date(2026, 1, 2)])
hit = st.tuples(st.integers(1, 4), st.integers(0, 2), st.integers(0, 1), st.integers(0, 3),
                urls, dates)
tables = st.tuples(st.lists(hit, min_size=1, max_size=40),
                   st.permutations([1, 2, 3, 4]),
                   st.lists(urls, max_size=3))


def brute_force(rows, run_order, seed):
    """Replay the runs one at a time, as the collector does."""
    ledger = {u for u in seed if u is not None}
    published, summary = [], {}
    for run in run_order:
        hits = sorted((r for r in rows if r[0] == run), key=lambda r: (r[1], r[2], r[3], r[4]))
        firsts, seen_urls = [], set()
        for r in hits:
            if r[5] not in seen_urls:
                seen_urls.add(r[5])
                firsts.append(r)
        cleaned = [r for r in firsts if r[6] is not None]
        new = [r for r in cleaned if r[5] is None or r[5] not in ledger]
        before = len(ledger)
        ledger |= {r[5] for r in cleaned if r[5] is not None}
        published += new
        summary[run] = (before, len(cleaned), len(cleaned) - len(new), len(new), len(ledger))
    return published, summary


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(tables)
def test_replay_equals_run_by_run(spark, data):
    raw, order, seed = data
    rows = [(run, t, loc, pos, 100 * run + i, url, d)
            for i, (run, t, loc, pos, url, d) in enumerate(raw)]
    start = dt.datetime(2026, 1, 1)
    runs = spark.createDataFrame(
        [(run, start + dt.timedelta(hours=order.index(run))) for run in (1, 2, 3, 4)],
        "run_id bigint, started_at timestamp_ntz")
    hits = spark.createDataFrame(rows, SCHEMA)
    seed_df = spark.createDataFrame([(u,) for u in seed], "job_url string")
    want_rows, want_summary = brute_force(rows, order, seed)

    got = history.replay(hits, runs, seed_df)
    key = ("run_id", "title_idx", "location_idx", "row_pos", "request_id", "job_url")
    assert sorted(tuple(r[c] for c in key) for r in got.collect()) == \
        sorted(tuple(r[:6]) for r in want_rows)

    classified = history.classify_cleaned(clean.clean_runs(hits), runs, seed_df)
    summary = history.run_summary(classified, runs, seed_df).collect()
    assert {r.run_id: (r.ledger_before, r.total_rows, r.already_seen, r.new_rows,
                       r.ledger_after) for r in summary} == want_summary
    # Published at most once, and re-partitioning changes nothing.
    urls_out = [r.job_url for r in got.collect() if r.job_url is not None]
    assert len(urls_out) == len(set(urls_out))
    again = history.replay(hits.repartition(5), runs, seed_df)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_core_plans_stay_in_the_jvm(spark, sf_mid):
    for df in (cleaning.clean_hits(spark, sf_mid), history_jobs.replay_run_history(spark, sf_mid),
               history_jobs.novelty_by_run(spark, sf_mid)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_keep_first_limits_before_the_shuffle(spark, sf_mid):
    plan = _plan(cleaning.clean_hits(spark, sf_mid))
    first_limit = plan.find("WindowGroupLimit")
    assert first_limit != -1
    # Two limits: the partial one below the exchange and the final one above it.
    assert plan.count("WindowGroupLimit") >= 2


# Made-up field text, including quotes, commas, newlines, backslashes and spaces.
field_text = st.text(alphabet=st.sampled_from(list('ab ,"\\\n\r\tNA-é🙂')), max_size=12)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(field_text, min_size=3, max_size=3), min_size=1, max_size=6))
def test_tokenizer_recovers_quoted_fields(records):
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
    writer.writerow(["a", "b", "c"])
    writer.writerows(records)
    assert split_records(out.getvalue()) == [["a", "b", "c"], *records]


def test_rebuilding_twice_changes_nothing(spark, sf_mid):
    first = sorted(r.job_url for r in snapshots.rebuild_seen_ledger(spark, sf_mid).collect())
    second = sorted(r.job_url for r in snapshots.rebuild_seen_ledger(spark, sf_mid).collect())
    assert first == second and len(first) == len(set(first))
