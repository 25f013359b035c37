import datetime as dt

from freshet.operators import search
from freshet.plans import searching, snapshots
from freshet.plans.catch_up import catch_up_days
from freshet.sources.tables import Tables


def test_a_period_equals_its_days_one_by_one(spark, sf_mid, tmp_path):
    first = dt.datetime(2026, 3, 2)
    days = [first + dt.timedelta(days=i) for i in range(4)]
    t = Tables(spark, sf_mid)
    ledger = {r["job_url"] for r in snapshots.rebuilt_keys(t).collect()}
    expected = []
    for day in days:
        hits = search.answer_searches(t.postings, searching.grid(t), t.sites, day, 24, 20)
        rows = search.clean_answers(hits).select(*searching.ANSWER_COLUMNS).collect()
        expected += [str((day, *r)) for r in rows if r["job_url"] is None or r["job_url"] not in ledger]
        ledger |= {r["job_url"] for r in rows} - {None}

    whole = catch_up_days(spark, sf_mid, first, days[-1])
    assert expected and sorted(str(tuple(r)) for r in whole.collect()) == sorted(expected)
    state = str(tmp_path)
    parts = [catch_up_days(spark, sf_mid, *period, state_path=state).collect() for period in ((first, days[1]), (days[2], days[-1]), (days[2], days[-1]))]
    assert sorted(str(tuple(r)) for r in parts[0] + parts[1]) == sorted(expected)
    assert sorted(map(str, parts[1])) == sorted(map(str, parts[2]))
