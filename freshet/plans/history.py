"""History jobs: what every run published, and how the ledger grew.

A run publishes its cleaned rows whose URL is null or was never seen: not in the
seed ledger and not carried by the cleaned rows of any earlier run (runs ordered
by ``started_at``, then ``run_id``). The jobs compute that for all runs at once
(see :mod:`freshet.operators.history`), so their cost does not grow with the
number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clean, history, ledger
from ..sources.tables import Tables
from .cleaning import CLEANED_CTE
from .common import HIT_COLUMNS, last_run_id

# The rows every run publishes, replayed in run order.
PUBLISHED_CTE = f"""
{CLEANED_CTE},
timed AS (SELECT c.*, r.started_at FROM cleaned c JOIN search_runs r USING (run_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_url ORDER BY started_at, run_id) AS run_rank
           FROM timed),
published AS (
  SELECT * EXCLUDE (run_rank) FROM ranked
  WHERE job_url IS NULL
     OR (run_rank = 1 AND NOT EXISTS (SELECT 1 FROM seen_ledger s WHERE s.job_url = ranked.job_url)))
"""

HIT_COLUMNS_SQL = ", ".join(HIT_COLUMNS)


def published_rows(spark: SparkSession, root: str, *only: str) -> DataFrame:
    """Every run's published rows with ``started_at``.

    With ``only``, just the columns needed to report on those columns are read
    (see :func:`freshet.operators.clean.slim`); otherwise all hit columns.
    """
    t = Tables(spark, root)
    hits = clean.slim(t.hits, *only) if only else t.hits
    return history.replay(hits, t.runs, t.seen)


def replay_run_history(spark: SparkSession, root: str) -> DataFrame:
    """The never-seen rows each run publishes, the ledger carried from run to run."""
    return published_rows(spark, root).select(*HIT_COLUMNS)


REPLAY_RUN_HISTORY_SQL = f"WITH {PUBLISHED_CTE} SELECT {HIT_COLUMNS_SQL} FROM published"


def first_published_run(spark: SparkSession, root: str) -> DataFrame:
    """For every URL ever published: the run that published it and when."""
    return history.first_publication(published_rows(spark, root, "job_url"))


FIRST_PUBLISHED_RUN_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT job_url, run_id, started_at FROM published WHERE job_url IS NOT NULL
"""


def duplicate_publications(published: DataFrame, key: str = "job_url") -> DataFrame:
    """Non-null URLs published by more than one run (a correct history has none)."""
    return (published.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count_distinct("run_id").alias("runs"))
            .where(F.col("runs") >= 2))


PUBLISHED_ONCE_CHECK_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT job_url, count(DISTINCT run_id) AS runs FROM published
WHERE job_url IS NOT NULL GROUP BY job_url HAVING count(DISTINCT run_id) >= 2
"""


def classified_rows(spark: SparkSession, root: str) -> tuple[DataFrame, Tables]:
    """Cleaned rows marked new or seen; only the columns the counts need are read."""
    t = Tables(spark, root)
    cleaned = clean.clean_runs(clean.slim(t.hits))
    return history.classify_cleaned(cleaned, t.runs, t.seen), t


def novelty_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Every run's comparison with the ledger, in run order."""
    classified, t = classified_rows(spark, root)
    summary = history.run_summary(classified, t.runs, t.seen)
    return summary.select("run_id", "ledger_before", "total_rows", "already_seen",
                          "new_rows", "ledger_after")


RUN_SUMMARY_SQL = f"""
WITH {PUBLISHED_CTE},
seed AS (SELECT count(DISTINCT job_url) AS n FROM seen_ledger),
tot AS (SELECT run_id, count(*) AS total_rows FROM timed GROUP BY run_id),
pub AS (SELECT run_id, count(*) AS new_rows, count(job_url) AS keys_added
        FROM published GROUP BY run_id),
per_run AS (
  SELECT r.run_id, r.started_at, coalesce(total_rows, 0) AS total_rows,
         coalesce(new_rows, 0) AS new_rows, coalesce(keys_added, 0) AS keys_added
  FROM search_runs r LEFT JOIN tot USING (run_id) LEFT JOIN pub USING (run_id)),
summary AS (
  SELECT *, CAST((SELECT n FROM seed) + coalesce(sum(keys_added) OVER (
              ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS BIGINT) AS ledger_before
  FROM per_run)
"""

NOVELTY_BY_RUN_SQL = f"""
{RUN_SUMMARY_SQL}
SELECT run_id, ledger_before, total_rows, total_rows - new_rows AS already_seen, new_rows,
       ledger_before + keys_added AS ledger_after
FROM summary
"""


def novelty_summary(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's comparison with the ledger (default: the last run)."""
    t = Tables(spark, root)
    run = last_run_id(t.runs) if run_id is None else run_id
    return novelty_by_run(spark, root).where(F.col("run_id") == F.lit(run))


NOVELTY_SUMMARY_SQL = f"""
SELECT * FROM ({NOVELTY_BY_RUN_SQL})
WHERE run_id = (SELECT run_id FROM search_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
"""


def ledger_growth(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's size before and after every run, and what each run added."""
    classified, t = classified_rows(spark, root)
    summary = history.run_summary(classified, t.runs, t.seen)
    return summary.select("run_id", "started_at",
                          F.col("ledger_before").alias("keys_before"), "new_rows",
                          "keys_added", F.col("ledger_after").alias("keys_after"))


LEDGER_GROWTH_SQL = f"""
{RUN_SUMMARY_SQL}
SELECT run_id, started_at, ledger_before AS keys_before, new_rows, keys_added,
       ledger_before + keys_added AS keys_after
FROM summary
"""


def new_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Published rows per board over the whole history."""
    return (published_rows(spark, root, "site").groupBy("site")
            .agg(F.count(F.lit(1)).alias("new_rows")))


NEW_BY_SITE_SQL = f"WITH {PUBLISHED_CTE} SELECT site, count(*) AS new_rows FROM published GROUP BY site"


def new_by_search(spark: SparkSession, root: str) -> DataFrame:
    """Published rows per search, credited to the first search that found the URL."""
    return (published_rows(spark, root, "search_title", "search_location")
            .groupBy("title_idx", "location_idx", "search_title", "search_location")
            .agg(F.count(F.lit(1)).alias("new_rows")))


NEW_BY_SEARCH_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT title_idx, location_idx, search_title, search_location, count(*) AS new_rows
FROM published GROUP BY ALL
"""


def new_by_posted_date(spark: SparkSession, root: str) -> DataFrame:
    """Published rows per posting date."""
    return (published_rows(spark, root, "date_posted").groupBy("date_posted")
            .agg(F.count(F.lit(1)).alias("new_rows")))


NEW_BY_POSTED_DATE_SQL = f"""
WITH {PUBLISHED_CTE} SELECT date_posted, count(*) AS new_rows FROM published GROUP BY date_posted
"""


def top_companies_new(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` companies with the most published rows (ties by name)."""
    counts = (published_rows(spark, root, "company").where(F.col("company").isNotNull())
              .groupBy("company").agg(F.count(F.lit(1)).alias("new_rows")))
    top = counts.orderBy(F.desc("new_rows"), F.asc("company")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("new_rows"), F.asc("company")))
    return top.select(rank.cast("int").alias("company_rank"), "company", "new_rows")


TOP_COMPANIES_NEW_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company) AS INTEGER) AS company_rank,
         company, count(*) AS new_rows
  FROM published WHERE company IS NOT NULL GROUP BY company)
WHERE company_rank <= 10
"""


def ledger_after_run(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Distinct ledger keys after one run (default: the last run)."""
    t = Tables(spark, root)
    run = last_run_id(t.runs) if run_id is None else run_id
    through = t.runs.where(F.col("run_id") == F.lit(run)).select(
        F.struct("started_at", "run_id")).scalar()
    return history.ledger_through(clean.clean_runs(clean.slim(t.hits)), t.runs, t.seen, through)


LEDGER_AFTER_LAST_RUN_SQL = f"""
WITH {CLEANED_CTE},
last AS (SELECT started_at, run_id FROM search_runs ORDER BY started_at DESC, run_id DESC LIMIT 1),
timed AS (SELECT c.job_url FROM cleaned c JOIN search_runs r USING (run_id), last
          WHERE (r.started_at, r.run_id) <= (last.started_at, last.run_id))
SELECT job_url FROM seen_ledger WHERE job_url IS NOT NULL
UNION
SELECT job_url FROM timed WHERE job_url IS NOT NULL
"""


def ledger_keys_with_first_run(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after the whole history: every key with the run that first published it.

    Seed keys carry a null run.
    """
    t = Tables(spark, root)
    seed = ledger.distinct_keys(t.seen).withColumn("run_id", F.lit(None).cast("bigint"))
    firsts = history.first_publication(history.replay(clean.slim(t.hits), t.runs, t.seen))
    return seed.unionByName(firsts.select("job_url", "run_id"))


LEDGER_KEYS_WITH_FIRST_RUN_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT DISTINCT job_url, CAST(NULL AS BIGINT) AS run_id FROM seen_ledger WHERE job_url IS NOT NULL
UNION ALL
SELECT job_url, run_id FROM published WHERE job_url IS NOT NULL
"""


def new_by_run_and_site(spark: SparkSession, root: str) -> DataFrame:
    """Published rows per run and board: which boards keep yielding new postings."""
    return (published_rows(spark, root, "site").groupBy("run_id", "site")
            .agg(F.count(F.lit(1)).alias("new_rows")))


NEW_BY_RUN_AND_SITE_SQL = f"""
WITH {PUBLISHED_CTE} SELECT run_id, site, count(*) AS new_rows FROM published GROUP BY ALL
"""
