import pytest

from freshet.operators import search
from freshet.plans import keys, searching
from freshet.sources.tables import Tables
from tests.oracle import assert_same

CASES = [
    (keys.filter_unseen, keys.FILTER_UNSEEN_SQL),
    (keys.project_keys, keys.PROJECT_KEYS_SQL),
    (keys.distinct_keys, keys.DISTINCT_KEYS_SQL),
    (keys.load_seen_ledger, keys.LOAD_SEEN_LEDGER_SQL),
    (keys.orphan_ledger_keys, keys.ORPHAN_LEDGER_KEYS_SQL),
    (keys.url_variant_groups, keys.URL_VARIANT_GROUPS_SQL),
    (keys.posting_url_variants, keys.POSTING_URL_VARIANTS_SQL),
    (searching.search_grid, searching.SEARCH_GRID_SQL),
    (searching.search_postings, searching.SEARCH_POSTINGS_SQL),
    (searching.cap_per_search, searching.CAP_PER_SEARCH_SQL),
    (searching.cap_per_search_site, searching.CAP_PER_SEARCH_SITE_SQL),
    (searching.filter_sites, searching.FILTER_SITES_SQL),
    (searching.filter_recent, searching.FILTER_RECENT_SQL),
    (searching.tag_provenance, searching.TAG_PROVENANCE_SQL),
    (searching.search_phrases, searching.SEARCH_PHRASE_SQL),
    (searching.snapshot_names, searching.SNAPSHOT_NAME_SQL),
    (searching.search_yield, searching.SEARCH_YIELD_SQL),
    (searching.search_overlap, searching.SEARCH_OVERLAP_SQL),
    (searching.hits_outside_lookback, searching.HITS_OUTSIDE_LOOKBACK_SQL),
    (searching.search_to_raw_snapshot, searching.SEARCH_TO_RAW_SNAPSHOT_SQL),
    (searching.search_yield_by_run, searching.SEARCH_YIELD_BY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "odd_root"])
def test_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def test_week_cap_binds(spark, sf_mid):
    week = searching.search_to_raw_snapshot(spark, sf_mid, hours=168)
    day = searching.search_to_raw_snapshot(spark, sf_mid, hours=24)
    assert week.count() >= day.count()


def test_filter_recent_rejects_non_positive_hours(spark, sf_small):
    with pytest.raises(ValueError):
        searching.filter_recent(spark, sf_small, hours=0)


def test_salted_match_equals_broadcast_match(spark, sf_mid):
    t = Tables(spark, sf_mid)
    grid = search.search_grid(t.titles, t.locations)
    cols = ("title_idx", "location_idx", "board_posting_id")
    broadcast = search.match_searches(t.postings, grid).select(*cols)
    salted = search.match_searches(t.postings, grid, broadcast_rows=0, salts=7).select(*cols)
    assert sorted(broadcast.collect()) == sorted(salted.collect())


def test_grid_positions_of_long_lists(spark):
    titles = spark.range(150_000).selectExpr("int(id) as title_idx", "'t' as search_title")
    locations = spark.createDataFrame([(2, "b"), (1, "a")], "location_idx int, search_location string")
    grid = search.search_grid(titles, locations).where("title_idx in (0, 149999)")
    assert sorted(tuple(r) for r in grid.select("grid_pos", "title_idx", "location_idx").collect()) == [
        (0, 0, 1), (1, 0, 2), (299_998, 149_999, 1), (299_999, 149_999, 2)]
