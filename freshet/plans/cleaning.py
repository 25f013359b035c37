"""Cleaning jobs: a run's hits into its raw snapshot, and what cleaning dropped.

Each job takes the folder holding the collector's tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over the
tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..operators.ranking import rank_within
from ..sources.tables import Tables
from .common import HIT_COLUMNS, last_run_id

ARRIVAL_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in clean.ARRIVAL_ORDER + clean.ARRIVAL_TIEBREAK)

# Cleaned rows of every run: first copy per URL in arrival order, then undated dropped.
CLEANED_CTE = f"""
cleaned AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, job_url ORDER BY {ARRIVAL_SQL}) AS copy_no
    FROM search_hits)
  WHERE copy_no = 1 AND date_posted IS NOT NULL)
"""


def drop_undated(spark: SparkSession, root: str) -> DataFrame:
    """Hits that carry a posting date; repeats kept."""
    return clean.drop_undated(Tables(spark, root).hits).select(*HIT_COLUMNS)


DROP_UNDATED_SQL = "SELECT * FROM search_hits WHERE date_posted IS NOT NULL"


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first hit of each URL within each run (null URLs are one group)."""
    return clean.keep_first(Tables(spark, root).hits).select(*HIT_COLUMNS)


DEDUP_KEEP_FIRST_SQL = f"""
SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, job_url ORDER BY {ARRIVAL_SQL}) AS copy_no
  FROM search_hits)
WHERE copy_no = 1
"""


def clean_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every run's raw snapshot: first copy per URL, then undated rows dropped."""
    return clean.clean_runs(Tables(spark, root).hits).select(*HIT_COLUMNS)


CLEAN_HITS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"


def sort_newest(spark: SparkSession, root: str) -> DataFrame:
    """Every run's cleaned rows with their rank in the raw snapshot, newest first.

    The rank is computed with :func:`~freshet.operators.ranking.rank_within`, so a
    run with very many rows is ranked by many tasks.
    """
    cleaned = clean.clean_runs(Tables(spark, root).hits)
    ranked = rank_within(cleaned, ("run_id",), clean.newest_order(cleaned), "newest_rank")
    return ranked.select(*HIT_COLUMNS, "newest_rank")


SORT_NEWEST_SQL = f"""
WITH {CLEANED_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY run_id
         ORDER BY date_posted DESC, {ARRIVAL_SQL}) AS INTEGER) AS newest_rank
FROM cleaned
"""


def preview_by_run(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest cleaned rows of every run, as the collector previews them."""
    cleaned = clean.clean_runs(Tables(spark, root).hits)
    top = clean.newest(cleaned, n)
    return top.select("run_id", *clean.PREVIEW_COLUMNS, "newest_rank")


PREVIEW_BY_RUN_SQL = f"""
WITH {CLEANED_CTE}
SELECT run_id, site, title, company, location, job_type, date_posted, newest_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id
           ORDER BY date_posted DESC, {ARRIVAL_SQL}) AS INTEGER) AS newest_rank
  FROM cleaned)
WHERE newest_rank <= 10
"""


def preview_newest(spark: SparkSession, root: str, run_id: int | None = None,
                   n: int = 10) -> DataFrame:
    """The ``n`` newest rows of one run's raw snapshot (default: the last run)."""
    t = Tables(spark, root)
    run = last_run_id(t.runs) if run_id is None else run_id
    hits = t.hits.where(F.col("run_id") == F.lit(run))
    top = clean.newest(clean.clean_runs(hits), n)
    return top.select(*clean.PREVIEW_COLUMNS, "newest_rank")


LAST_RUN_SQL = "(SELECT run_id FROM search_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)"

PREVIEW_NEWEST_SQL = f"""
WITH {CLEANED_CTE}
SELECT site, title, company, location, job_type, date_posted, newest_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id
           ORDER BY date_posted DESC, {ARRIVAL_SQL}) AS INTEGER) AS newest_rank
  FROM cleaned WHERE run_id = {LAST_RUN_SQL})
WHERE newest_rank <= 10
"""


def cleaning_counts(hits: DataFrame) -> DataFrame:
    """Per run: rows in, duplicate URLs removed, undated firsts removed, rows kept.

    Two aggregations over the hits: a row count per run (only ``run_id`` is
    read), and counts over the first copies, whose window is cut to one row per
    (run, URL) on the map side.
    """
    rows_in = hits.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_in"))
    firsts = (clean.keep_first(clean.slim(hits)).groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("firsts"),
                   F.count_if(F.col("date_posted").isNull()).alias("undated")))
    return (rows_in.join(firsts, "run_id")
            .select("run_id", "rows_in",
                    (F.col("rows_in") - F.col("firsts")).alias("duplicates"),
                    "undated",
                    (F.col("firsts") - F.col("undated")).alias("kept")))


def cleaning_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning report for every run of the hits."""
    return cleaning_counts(Tables(spark, root).hits)


CLEANING_BY_RUN_SQL = f"""
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, job_url ORDER BY {ARRIVAL_SQL}) AS copy_no
    FROM search_hits) WHERE copy_no = 1),
ins AS (SELECT run_id, count(*) AS rows_in FROM search_hits GROUP BY run_id),
f AS (SELECT run_id, count(*) AS firsts, count(*) FILTER (WHERE date_posted IS NULL) AS undated
      FROM firsts GROUP BY run_id)
SELECT ins.run_id, rows_in, rows_in - firsts AS duplicates, undated, firsts - undated AS kept
FROM ins JOIN f USING (run_id)
"""


def cleaning_report(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Cleaning report for one run (default: the last run)."""
    t = Tables(spark, root)
    run = last_run_id(t.runs) if run_id is None else run_id
    return cleaning_counts(t.hits.where(F.col("run_id") == F.lit(run)))


CLEANING_REPORT_SQL = f"""
SELECT * FROM ({CLEANING_BY_RUN_SQL}) WHERE run_id = {LAST_RUN_SQL}
"""


def lost_undated_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs lost from a run: the first copy is undated while a later copy is dated.

    One grouped aggregation per (run, URL); partial aggregation on the map side
    keeps a hot URL from collecting in one task.
    """
    hits = clean.slim(Tables(spark, root).hits).where(F.col("job_url").isNotNull())
    first = F.min(F.struct(clean.arrival_key(hits).alias("k"),
                           F.col("date_posted").isNull().alias("undated")))
    grouped = hits.groupBy("run_id", "job_url").agg(
        first.alias("first"),
        F.count_if(F.col("date_posted").isNotNull()).alias("dated_copies"))
    return (grouped.where(F.col("first.undated") & (F.col("dated_copies") > 0))
            .select("run_id", "job_url", "dated_copies"))


LOST_UNDATED_URLS_SQL = f"""
SELECT run_id, job_url, dated_copies FROM (
  SELECT run_id, job_url,
    first(date_posted IS NULL ORDER BY {ARRIVAL_SQL}) AS first_undated,
    count(date_posted) AS dated_copies
  FROM search_hits WHERE job_url IS NOT NULL GROUP BY run_id, job_url)
WHERE first_undated AND dated_copies > 0
"""


def null_url_rows_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: rows without a URL, and whether the first of them survives cleaning."""
    hits = clean.slim(Tables(spark, root).hits)
    no_url = F.col("job_url").isNull()
    first_null = F.min(F.when(no_url, F.struct(clean.arrival_key(hits).alias("k"),
                                               F.col("date_posted").isNotNull().alias("dated"))))
    grouped = hits.groupBy("run_id").agg(F.count_if(no_url).alias("null_url_hits"),
                                         first_null.alias("first"))
    kept = F.when(F.coalesce(F.col("first.dated"), F.lit(False)), 1).otherwise(0)
    return grouped.select("run_id", "null_url_hits", kept.cast("int").alias("null_url_kept"))


NULL_URL_ROWS_BY_RUN_SQL = f"""
SELECT run_id,
  count(*) FILTER (WHERE job_url IS NULL) AS null_url_hits,
  CAST(coalesce(first(date_posted IS NOT NULL ORDER BY {ARRIVAL_SQL})
       FILTER (WHERE job_url IS NULL), false) AS INTEGER) AS null_url_kept
FROM search_hits GROUP BY run_id
"""


def duplicate_url_report(spark: SparkSession, root: str) -> DataFrame:
    """URLs found more than once in a run: copies, searches, and who got the credit."""
    hits = Tables(spark, root).hits.where(F.col("job_url").isNotNull())
    hits = hits.select("run_id", "job_url", *clean.ARRIVAL_ORDER)
    grouped = hits.groupBy("run_id", "job_url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("title_idx", "location_idx").alias("searches"),
        F.min(F.struct(clean.arrival_key(hits).alias("k"))).alias("first"))
    return (grouped.where(F.col("copies") >= 2)
            .select("run_id", "job_url", "copies", "searches",
                    F.col("first.k.title_idx").alias("first_title_idx"),
                    F.col("first.k.location_idx").alias("first_location_idx")))


DUPLICATE_URL_REPORT_SQL = f"""
SELECT run_id, job_url, count(*) AS copies,
  count(DISTINCT (title_idx, location_idx)) AS searches,
  first(title_idx ORDER BY {ARRIVAL_SQL}) AS first_title_idx,
  first(location_idx ORDER BY {ARRIVAL_SQL}) AS first_location_idx
FROM search_hits WHERE job_url IS NOT NULL
GROUP BY run_id, job_url HAVING count(*) >= 2
"""
