from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from freshet.plans import collector, coverage, snapshots, versions
from freshet.sources import snapshots as snap
from freshet.sources.ledger_store import LedgerStore
from freshet.sources.tables import Tables
from tests.oracle import assert_same

CASES = [
    (coverage.build_search_requests, coverage.BUILD_SEARCH_REQUESTS_SQL),
    (coverage.search_coverage_gaps, coverage.SEARCH_COVERAGE_GAPS_SQL),
    (coverage.pay_by_search, coverage.PAY_BY_SEARCH_SQL),
    (versions.posting_versions, versions.POSTING_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, odd_root, job, sql):
    assert assert_same(job(spark, sf_mid), sf_mid, sql) > 0
    assert_same(job(spark, odd_root), odd_root, sql)


def test_cover_order_equals_a_greedy_loop(spark, sf_small, odd_root):
    for root in (sf_small, odd_root):
        found = defaultdict(set)
        for title, location, url in spark.read.parquet(f"{root}/search_hits.parquet").select("title_idx", "location_idx", "job_url").collect():
            found[title, location] |= {url} - {None}
        expected, covered, left = [], set(), dict(found)
        while left:
            best = min(left, key=lambda x: (-len(left[x] - covered), x))
            added = len(left.pop(best) - covered)
            covered |= found[best]
            expected.append((len(expected) + 1, *best, len(found[best]), added, len(covered)))
        assert [tuple(r) for r in coverage.search_cover_order(spark, root).orderBy("position").collect()] == expected


def test_undelivered_postings_are_recovered_once(spark, sf_small, tmp_path):
    recovered = versions.undelivered_postings(spark, sf_small, str(tmp_path))
    files = snapshots.parsed_files(Tables(spark, sf_small))
    usable = snap.rows(snap.usable(files), keep=("folder", "modified_at", "file_id")).collect()
    sent = {r["job_url"] for r in usable if r["folder"] == snap.OUTPUT_FOLDER}
    first = {}
    for r in sorted(usable, key=lambda r: (r["modified_at"], r["file_id"], r["row_no"])):
        if r["folder"] == snap.RAW_FOLDER and r["job_url"] is not None and r["job_url"] not in sent:
            first.setdefault(r["job_url"], (r["file_id"], *(r[c] for c in snap.SNAPSHOT_COLUMNS)))
    assert first and sorted(map(str, first.values())) == sorted(str(tuple(r)) for r in recovered.collect())
    assert spark.read.parquet(f"{tmp_path}/quarantine").where("reason = 'ok'").count() == 0

    urls = F.concat_ws("\n", F.lit("job_url"), F.collect_list(F.concat(F.lit('"'), "job_url", F.lit('"'))))
    delivered = recovered.agg(urls.alias("content")).select(
        F.lit(-1).cast("bigint").alias("file_id"), F.lit(snap.OUTPUT_FOLDER).alias("folder"), F.lit("jobs_new_x.csv").alias("file_name"),
        F.localtimestamp().alias("modified_at"), "content")
    catalog = Tables(spark, sf_small).snapshots.select(*snap.CATALOG_COLUMNS).unionByName(delivered)
    assert versions.undelivered(snap.parse(catalog)).count() == 0


def test_a_seed_that_was_cut_off_is_written_again(spark, sf_small, tmp_path):
    unbroken = collector.publish_run(spark, sf_small).count()
    (tmp_path / "ledger" / "seed" / "_temporary").mkdir(parents=True)
    assert not LedgerStore(spark, f"{tmp_path}/ledger").has_seed()
    assert collector.publish_run(spark, sf_small, state_path=str(tmp_path)).count() == unbroken
    assert LedgerStore(spark, f"{tmp_path}/ledger").has_seed()
