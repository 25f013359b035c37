import datetime as dt

import pytest

from freshet.__main__ import jobs, main, settings


def test_run_writes_the_result(spark, sf_small, tmp_path):
    out = tmp_path / "clean"
    assert main(["run", "clean_hits", "--tables", sf_small, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_settings_follow_the_job():
    job = jobs()["run_last_day"]
    given = settings(job, ["as_of=2026-04-28", "state_path=/data/a=b"])
    assert given == {"as_of": dt.datetime(2026, 4, 28), "state_path": "/data/a=b"}
    assert settings(jobs()["publish_run"], ["run_id=7"]) == {"run_id": 7}
    with pytest.raises(ValueError, match="no parameter 'hours'"):
        settings(job, ["hours=3"])
