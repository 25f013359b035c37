import pytest

from freshet.plans import history
from tests.oracle import assert_same

CASES = [
    (history.replay_run_history, history.REPLAY_RUN_HISTORY_SQL),
    (history.first_published_run, history.FIRST_PUBLISHED_RUN_SQL),
    (history.novelty_by_run, history.NOVELTY_BY_RUN_SQL),
    (history.novelty_summary, history.NOVELTY_SUMMARY_SQL),
    (history.ledger_growth, history.LEDGER_GROWTH_SQL),
    (history.new_by_site, history.NEW_BY_SITE_SQL),
    (history.new_by_search, history.NEW_BY_SEARCH_SQL),
    (history.new_by_posted_date, history.NEW_BY_POSTED_DATE_SQL),
    (history.top_companies_new, history.TOP_COMPANIES_NEW_SQL),
    (history.ledger_after_run, history.LEDGER_AFTER_LAST_RUN_SQL),
    (history.ledger_keys_with_first_run, history.LEDGER_KEYS_WITH_FIRST_RUN_SQL),
    (history.new_by_run_and_site, history.NEW_BY_RUN_AND_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def test_published_once(spark, odd_root):
    published = history.published_rows(spark, odd_root)
    assert history.duplicate_publications(published).count() == 0


def test_laws(spark, odd_root):
    rows = history.novelty_by_run(spark, odd_root).orderBy("run_id").collect()
    growth = {r.run_id: r for r in history.ledger_growth(spark, odd_root).collect()}
    for r in rows:
        assert r.total_rows == r.already_seen + r.new_rows
        assert r.ledger_after >= r.ledger_before
        assert growth[r.run_id].keys_after == r.ledger_after
