"""Search jobs: the request grid, answering searches from landed postings, and
reports on what the searches returned."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import new_snapshot_name, raw_snapshot_name, search_phrase
from ..operators import search
from ..operators.sizing import RUNS_MAX_ROWS, broadcast_if_small
from ..session import new_state_dir
from ..sources.tables import Tables
from .common import HIT_COLUMNS, POSTING_COLUMNS

# Default as-of time for runs answered from landed postings.
DEFAULT_AS_OF = dt.datetime(2026, 4, 27)
DEFAULT_CAP = 20


def grid(t: Tables) -> DataFrame:
    return search.search_grid(t.titles, t.locations)


def search_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every configured title crossed with every configured location, title first."""
    return grid(Tables(spark, root)).select("title_idx", "search_title", "location_idx",
                                            "search_location", "grid_pos")


SEARCH_GRID_SQL = """
SELECT title_idx, search_title, location_idx, search_location,
       CAST(row_number() OVER (ORDER BY title_idx, location_idx) - 1 AS INTEGER) AS grid_pos
FROM search_titles, search_locations
"""

# Postings answering each search: exact location, title containing the search title.
MATCHES_CTE = """
matches AS (
  SELECT g.title_idx, g.location_idx, g.search_title, g.search_location, p.*
  FROM job_postings p
  JOIN (SELECT * FROM search_titles, search_locations) g
    ON p.location = g.search_location AND contains(lower(p.title), lower(g.search_title)))
"""


def search_postings(spark: SparkSession, root: str) -> DataFrame:
    """Every (search, posting) pair where the posting answers the search."""
    t = Tables(spark, root)
    m = search.match_searches(t.postings, grid(t))
    return m.select("title_idx", "location_idx", "search_title", "search_location",
                    "board_posting_id", "site", "job_url", "title", "location", "listed_at")


SEARCH_POSTINGS_SQL = f"""
WITH {MATCHES_CTE}
SELECT title_idx, location_idx, search_title, search_location, board_posting_id, site,
       job_url, title, location, listed_at FROM matches
"""


def _capped(spark: SparkSession, root: str, n: int, by: tuple[str, ...]) -> DataFrame:
    t = Tables(spark, root)
    m = search.match_searches(t.postings, grid(t))
    capped = search.cap_newest(m, n, by=by)
    return capped.select("title_idx", "location_idx", "board_posting_id", "site", "job_url",
                         "listed_at", "rank_in_group")


def cap_per_search(spark: SparkSession, root: str, n: int = DEFAULT_CAP) -> DataFrame:
    """Each search's ``n`` newest matching postings, as a results-wanted limit would."""
    return _capped(spark, root, n, ("title_idx", "location_idx"))


def cap_per_search_site(spark: SparkSession, root: str, n: int = DEFAULT_CAP) -> DataFrame:
    """Each search's ``n`` newest matching postings per board."""
    return _capped(spark, root, n, ("title_idx", "location_idx", "site"))


def _cap_sql(by: str) -> str:
    return f"""
WITH {MATCHES_CTE}
SELECT * FROM (
  SELECT title_idx, location_idx, board_posting_id, site, job_url, listed_at,
         CAST(row_number() OVER (PARTITION BY {by}
              ORDER BY listed_at DESC NULLS LAST, board_posting_id) AS INTEGER) AS rank_in_group
  FROM matches)
WHERE rank_in_group <= 20
"""


CAP_PER_SEARCH_SQL = _cap_sql("title_idx, location_idx")
CAP_PER_SEARCH_SITE_SQL = _cap_sql("title_idx, location_idx, site")


def filter_sites(spark: SparkSession, root: str) -> DataFrame:
    """Hits from the configured boards, the excluded board removed wherever listed."""
    t = Tables(spark, root)
    return search.filter_sites(t.hits, t.sites).select(*HIT_COLUMNS)


FILTER_SITES_SQL = """
SELECT * FROM search_hits
WHERE site IN (SELECT site FROM job_sites WHERE enabled AND site <> 'glassdoor')
"""


def filter_recent(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  hours: int = 24) -> DataFrame:
    """Landed postings listed within the lookback before ``as_of`` (null times pass)."""
    postings = Tables(spark, root).postings
    return search.filter_recent(postings, as_of, hours).select(*POSTING_COLUMNS)


FILTER_RECENT_SQL = """
SELECT * FROM job_postings
WHERE listed_at IS NULL
   OR (listed_at >= TIMESTAMP '2026-04-27 00:00:00' - INTERVAL 24 HOUR
       AND listed_at < TIMESTAMP '2026-04-27 00:00:00')
"""


def tag_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Hits tagged with the configured title and location of their search."""
    t = Tables(spark, root)
    return search.tag_provenance(t.hits, t.titles, t.locations).select(*HIT_COLUMNS)


TAG_PROVENANCE_SQL = f"""
SELECT {", ".join(
    "t.search_title" if c == "search_title" else
    "l.search_location" if c == "search_location" else f"h.{c}" for c in HIT_COLUMNS)}
FROM search_hits h
LEFT JOIN search_titles t USING (title_idx)
LEFT JOIN search_locations l USING (location_idx)
"""


def search_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The free-text phrase each request sent to aggregator boards."""
    t = Tables(spark, root)
    titles = broadcast_if_small(t.titles.select("title_idx", "search_title"))
    locs = broadcast_if_small(t.locations.select("location_idx", "search_location"))
    req = (t.requests.select("request_id", "title_idx", "location_idx", "hours_old")
           .join(titles, "title_idx", "left").join(locs, "location_idx", "left"))
    return req.select("request_id",
                      search_phrase(F.col("search_title"), F.col("search_location"),
                                    F.col("hours_old")).alias("search_phrase"))


SEARCH_PHRASE_SQL = """
SELECT r.request_id,
       t.search_title || ' jobs in ' || l.search_location || ' last '
         || CAST(r.hours_old AS VARCHAR) || ' hours' AS search_phrase
FROM search_requests r
LEFT JOIN search_titles t USING (title_idx)
LEFT JOIN search_locations l USING (location_idx)
"""


def snapshot_names(spark: SparkSession, root: str) -> DataFrame:
    """The raw and new-postings snapshot file names of every run."""
    runs = Tables(spark, root).runs
    return runs.select("run_id",
                       raw_snapshot_name(F.col("hours_old"), F.col("started_at")).alias("raw_name"),
                       new_snapshot_name(F.col("finished_at")).alias("new_name"))


SNAPSHOT_NAME_SQL = """
SELECT run_id,
       'jobs_' || CAST(hours_old AS VARCHAR) || 'h_' || strftime(started_at, '%Y-%m-%d_%H-%M')
         || '.csv' AS raw_name,
       'jobs_new_' || strftime(finished_at, '%Y-%m-%d_%H-%M') || '.csv' AS new_name
FROM search_runs
"""


def search_yield(spark: SparkSession, root: str) -> DataFrame:
    """Rows each request returned, and whether it found rows, came back empty or failed."""
    t = Tables(spark, root)
    counts = t.hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("hits"))
    req = t.requests.select("request_id", "run_id", "title_idx", "location_idx", "error")
    joined = req.join(counts, "request_id", "left")
    hits = F.coalesce(F.col("hits"), F.lit(0).cast("bigint"))
    status = (F.when(F.col("error").isNotNull(), "error")
              .when(hits > 0, "found").otherwise("empty"))
    return joined.select("request_id", "run_id", "title_idx", "location_idx",
                         hits.alias("hits"), status.alias("status"))


SEARCH_YIELD_SQL = """
SELECT r.request_id, r.run_id, r.title_idx, r.location_idx, coalesce(c.hits, 0) AS hits,
       CASE WHEN r.error IS NOT NULL THEN 'error'
            WHEN coalesce(c.hits, 0) > 0 THEN 'found' ELSE 'empty' END AS status
FROM search_requests r
LEFT JOIN (SELECT request_id, count(*) AS hits FROM search_hits GROUP BY request_id) c
  USING (request_id)
"""


def search_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many (run, URL) pairs each two searches both found.

    The hits are first reduced to distinct (run, URL, search) triples, so a URL
    holds at most one row per configured search in each run; the self join then
    pairs searches, a number bounded by the size of the search grid, not by the
    hits.
    """
    found = (Tables(spark, root).hits.where(F.col("job_url").isNotNull())
             .select("run_id", "job_url", "title_idx", "location_idx").distinct())
    a = found.select("run_id", "job_url", F.col("title_idx").alias("title_idx_a"),
                     F.col("location_idx").alias("location_idx_a"))
    b = found.select("run_id", "job_url", F.col("title_idx").alias("title_idx_b"),
                     F.col("location_idx").alias("location_idx_b"))
    before = (F.struct("title_idx_a", "location_idx_a") < F.struct("title_idx_b", "location_idx_b"))
    pairs = a.join(b, ["run_id", "job_url"]).where(before)
    return (pairs.groupBy("title_idx_a", "location_idx_a", "title_idx_b", "location_idx_b")
            .agg(F.count(F.lit(1)).alias("shared_urls")))


SEARCH_OVERLAP_SQL = """
WITH found AS (SELECT DISTINCT run_id, job_url, title_idx, location_idx
               FROM search_hits WHERE job_url IS NOT NULL)
SELECT a.title_idx AS title_idx_a, a.location_idx AS location_idx_a,
       b.title_idx AS title_idx_b, b.location_idx AS location_idx_b, count(*) AS shared_urls
FROM found a JOIN found b USING (run_id, job_url)
WHERE (a.title_idx, a.location_idx) < (b.title_idx, b.location_idx)
GROUP BY ALL
"""


def hits_outside_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Per run: hits listed outside the lookback the run asked for."""
    t = Tables(spark, root)
    runs = broadcast_if_small(t.runs.select("run_id", "started_at", "hours_old"), RUNS_MAX_ROWS)
    joined = t.hits.select("run_id", "listed_at").join(runs, "run_id")
    ts = F.col("listed_at")
    inside = search.within_lookback(ts, F.col("started_at"), F.col("hours_old"))
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(ts.isNull()).alias("no_listed_at"),
        F.count_if(ts.isNotNull() & ~inside).alias("outside"))


HITS_OUTSIDE_LOOKBACK_SQL = """
SELECT run_id, count(*) AS hits, count(*) FILTER (WHERE listed_at IS NULL) AS no_listed_at,
       count(*) FILTER (WHERE listed_at IS NOT NULL AND NOT (
         listed_at >= started_at - hours_old * INTERVAL 1 HOUR AND listed_at < started_at))
         AS outside
FROM search_hits JOIN search_runs USING (run_id)
GROUP BY run_id
"""

# Output columns of a run answered from landed postings.
ANSWER_COLUMNS = ("title_idx", "location_idx", "search_title", "search_location",
                  *[c for c in POSTING_COLUMNS])


def answers(t: Tables, as_of: dt.datetime, hours: int, cap: int, path: str) -> DataFrame:
    """What all searches find in the landed postings, written to ``path`` and read back.

    Raises, writing nothing, when no search matches.
    """
    hits = search.answer_searches(t.postings, grid(t), t.sites, as_of, hours, cap)
    if hits.limit(1).count() == 0:
        raise ValueError("no search matched any posting")
    hits.write.mode("overwrite").parquet(path)
    return t.spark.read.schema(hits.schema).parquet(path)


def search_outcomes(grid: DataFrame, hits: DataFrame) -> DataFrame:
    """Per configured search: rows it returned and 'found' or 'empty'."""
    counts = hits.groupBy("title_idx", "location_idx").agg(F.count(F.lit(1)).alias("hits"))
    found = F.coalesce(F.col("hits"), F.lit(0).cast("bigint"))
    return (grid.select("title_idx", "location_idx", "search_title", "search_location")
            .join(counts, ["title_idx", "location_idx"], "left")
            .select("title_idx", "location_idx", "search_title", "search_location",
                    found.alias("hits"),
                    F.when(found > 0, "found").otherwise("empty").alias("status")))


def answer_cleaning_counts(hits: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows in, duplicate URLs removed, undated first copies removed, rows kept.

    Distinct URLs count all null URLs as one value, as keep-first groups them.
    """
    kept = cleaned.agg(F.count(F.lit(1))).scalar()
    firsts = (F.count_distinct("job_url")
              + F.coalesce(F.max(F.col("job_url").isNull().cast("int")), F.lit(0)))
    counts = hits.agg(F.count(F.lit(1)).alias("rows_in"), firsts.alias("firsts"))
    return counts.select("rows_in", (F.col("rows_in") - F.col("firsts")).alias("duplicates"),
                         (F.col("firsts") - kept).alias("undated"), kept.alias("kept"))


def written_report(grid: DataFrame, hits: DataFrame, ranked: DataFrame, path: str) -> dict[str, DataFrame]:
    """A run's report, each part written below ``path``: its searches, cleaning counts and ten newest rows."""
    report = {"searches": search_outcomes(grid, hits), "cleaning": answer_cleaning_counts(hits, ranked),
              "preview": ranked.where(F.col("newest_rank") <= 10)}
    with ThreadPoolExecutor(len(report)) as pool:
        list(pool.map(lambda x: x[1].coalesce(1).write.mode("overwrite").parquet(f"{path}/{x[0]}"), report.items()))
    return {name: df.sparkSession.read.parquet(f"{path}/{name}") for name, df in report.items()}


def search_to_raw_snapshot(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           hours: int = 24, cap: int = DEFAULT_CAP, state_path: str | None = None) -> DataFrame:
    """The search stage alone: answer, merge, keep first per URL, drop undated, rank.

    Writes ``answers``, the ``raw`` snapshot and the ``report`` below ``state_path`` (a new folder
    unless given). Raises, writing nothing, when no search matches.
    """
    t, path = Tables(spark, root), state_path or new_state_dir(spark, "search")
    hits = answers(t, as_of, hours, cap, f"{path}/answers")
    snapshot = search.rank_snapshot(search.clean_answers(hits)).select(*ANSWER_COLUMNS, "newest_rank")
    snapshot.write.mode("overwrite").parquet(f"{path}/raw")
    raw = spark.read.parquet(f"{path}/raw")
    written_report(grid(t), hits, raw, f"{path}/report")
    return raw


def answers_cte(hours: int) -> str:
    """SQL for the cleaned answers of a run over the last ``hours``."""
    return f"""
{MATCHES_CTE},
answered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title_idx, location_idx, site
                                 ORDER BY listed_at DESC NULLS LAST, board_posting_id) AS cap_rank
    FROM matches
    WHERE site IN (SELECT site FROM job_sites WHERE enabled AND site <> 'glassdoor')
      AND (listed_at IS NULL OR (listed_at >= TIMESTAMP '2026-04-27 00:00:00' - INTERVAL {hours} HOUR
                                 AND listed_at < TIMESTAMP '2026-04-27 00:00:00')))
  WHERE cap_rank <= 20),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_url ORDER BY title_idx, location_idx,
                                 listed_at DESC NULLS LAST, board_posting_id) AS copy_no
    FROM answered)
  WHERE copy_no = 1 AND date_posted IS NOT NULL)
"""


SEARCH_TO_RAW_SNAPSHOT_SQL = f"""
WITH {answers_cte(24)}
SELECT {", ".join(ANSWER_COLUMNS)},
       CAST(row_number() OVER (ORDER BY date_posted DESC, title_idx, location_idx,
            listed_at DESC NULLS LAST, board_posting_id) AS INTEGER) AS newest_rank
FROM firsts
"""


def search_yield_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: requests sent, and how many found rows, came back empty or failed."""
    per_request = search_yield(spark, root)
    return per_request.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "found").alias("found"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "error").alias("failed"))


SEARCH_YIELD_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE status = 'found') AS found,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'error') AS failed
FROM ({SEARCH_YIELD_SQL}) GROUP BY run_id
"""
