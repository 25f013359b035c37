"""Postings that the feed itself doesn't show again: changed at a known URL, or never delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clean
from ..operators.ledger import filter_unseen
from ..operators.sizing import RUNS_MAX_ROWS, broadcast_if_small
from ..session import new_state_dir
from ..sources import snapshots as snap
from ..sources.csv_io import write_snapshot
from ..sources.tables import Tables
from .cleaning import CLEANED_CTE
from .snapshots import parsed_files, quarantine

TRACKED = ("title", "company", "location", "job_type", "job_interval", "min_amount", "max_amount",
           "currency", "description")


def posting_versions(spark: SparkSession, root: str) -> DataFrame:
    """The change history of every posting: a row each time a tracked value differs from before.

    Boards often leave fields out, so a missing value counts as unchanged. All steps after
    cleaning share one shuffle on the URL.
    """
    t = Tables(spark, root)
    runs = broadcast_if_small(t.runs.select("run_id", "started_at"), RUNS_MAX_ROWS)
    found = clean.clean_runs(t.hits.where("job_url is not null").join(runs, "run_id"))
    by_url = Window.partitionBy("job_url")
    order = by_url.orderBy("started_at", "run_id")
    known = found.select("job_url", "started_at", "run_id", *[F.last(c, ignorenulls=True).over(order).alias(c) for c in TRACKED])
    now = F.struct(*TRACKED)
    state = known.withColumns({"before": F.lag(now).over(order), "finding": F.row_number().over(order), "findings": F.count("*").over(by_url)})
    starts = state.where((F.col("finding") == 1) | ~now.eqNullSafe(F.col("before")))
    following = F.coalesce(F.lead("finding").over(order), F.col("findings") + 1)
    return starts.select("job_url", F.row_number().over(order).alias("version"), *TRACKED,
                         F.col("started_at").alias("valid_from"), F.lead("started_at").over(order).alias("valid_to"),
                         (following - F.col("finding")).cast("bigint").alias("runs_found"))


POSTING_VERSIONS_SQL = f"""
WITH {CLEANED_CTE},
known AS (
  SELECT job_url, r.started_at, run_id,
         {', '.join(f'last_value({c} IGNORE NULLS) OVER w AS {c}' for c in TRACKED)}
  FROM cleaned JOIN search_runs r USING (run_id) WHERE job_url IS NOT NULL
  WINDOW w AS (PARTITION BY job_url ORDER BY r.started_at, run_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
changes AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
         OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in TRACKED)}
         THEN 1 ELSE 0 END AS changed
  FROM known WINDOW w AS (PARTITION BY job_url ORDER BY started_at, run_id)),
numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY job_url ORDER BY started_at, run_id) AS INTEGER) AS version
  FROM changes),
versions AS (
  SELECT job_url, version, {', '.join(f'arg_min(struct_pack(v := {c}), (started_at, run_id)).v AS {c}' for c in TRACKED)},
         min(started_at) AS valid_from, count(*) AS runs_found
  FROM numbered GROUP BY job_url, version)
SELECT job_url, version, {', '.join(TRACKED)}, valid_from,
       lead(valid_from) OVER (PARTITION BY job_url ORDER BY version) AS valid_to, runs_found
FROM versions
"""


def undelivered(catalog: DataFrame) -> DataFrame:
    """The first row of every URL in the usable raw files that no usable output file holds."""
    parsed = snap.usable(catalog)
    raw = snap.rows(parsed.where(F.col("folder") == snap.RAW_FOLDER), keep=("file_id", "modified_at"))
    sent = snap.rows(parsed.where(F.col("folder") == snap.OUTPUT_FOLDER), columns=("job_url",))
    lost = filter_unseen(raw.where("job_url is not null"), sent.select("job_url").where("job_url is not null"))
    first = Window.partitionBy("job_url").orderBy("modified_at", "file_id", "row_no")
    return (lost.withColumn("copy", F.row_number().over(first)).where("copy = 1")
            .select("file_id", *snap.SNAPSHOT_COLUMNS))


def undelivered_postings(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Scraped postings that no new-postings snapshot delivered, written as one.

    Writes the rows to ``recovered`` and the skipped files with their reasons to ``quarantine``
    below ``state_path`` (a new folder unless given).
    """
    path = state_path or new_state_dir(spark, "undelivered")
    parsed = parsed_files(Tables(spark, root))
    quarantine(snap.file_status(parsed), path)
    write_snapshot(undelivered(parsed), f"{path}/recovered")
    return spark.read.parquet(f"{path}/recovered")
