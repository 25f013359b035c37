"""Sketch-based reports within their stated error of the exact answers."""

import duckdb
import pytest

from freshet.plans import approx, history
from tests.oracle import duck_rows


@pytest.fixture(params=["sf_mid", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_distinct_urls_by_site(spark, root):
    got = {r.site: r.approx_urls for r in approx.approx_distinct_urls_by_site(spark, root).collect()}
    _, exact = duck_rows(root, "SELECT site, count(DISTINCT job_url) FROM search_hits "
                               "GROUP BY site HAVING count(job_url) > 0")
    assert set(got) == {s for s, _ in exact}
    for site, n in exact:
        assert abs(got[site] - n) <= 0.05 * n


def test_ledger_size(spark, root):
    got = approx.approx_ledger_size(spark, root).first().approx_keys
    _, rows = duck_rows(root, f"SELECT count(*) FROM ({history.LEDGER_AFTER_LAST_RUN_SQL})")
    assert abs(got - rows[0][0]) <= 0.05 * rows[0][0]


def test_top_companies(spark, root):
    got = {r.company: r.est_rows for r in approx.approx_top_companies(spark, root).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(f"SELECT company, count(*) FROM '{root}/search_hits.parquet' "
                             "WHERE company IS NOT NULL GROUP BY company").fetchall())
    n = sum(exact.values())
    assert len(got) <= 20
    for company, c in exact.items():
        if c > 0.02 * n:
            assert company in got
    for company, est in got.items():
        assert exact[company] >= 0.01 * n
        assert abs(est - exact[company]) <= 0.005 * n
