"""Key jobs: the unseen filter, key projections and ledger hygiene reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalized_url
from ..operators import ledger
from ..sources.tables import Tables
from .common import HIT_COLUMNS


def filter_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Hits whose URL is null or not in the seen ledger; repeats kept."""
    t = Tables(spark, root)
    return ledger.filter_unseen(t.hits, t.seen).select(*HIT_COLUMNS)


FILTER_UNSEEN_SQL = """
SELECT * FROM search_hits h
WHERE NOT EXISTS (SELECT 1 FROM seen_ledger s WHERE s.job_url = h.job_url)
"""


def project_keys(spark: SparkSession, root: str) -> DataFrame:
    """The non-null URL of every hit, repeats kept."""
    return ledger.project_keys(Tables(spark, root).hits)


PROJECT_KEYS_SQL = "SELECT job_url FROM search_hits WHERE job_url IS NOT NULL"


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null URLs over all landed hits."""
    return ledger.distinct_keys(Tables(spark, root).hits)


DISTINCT_KEYS_SQL = "SELECT DISTINCT job_url FROM search_hits WHERE job_url IS NOT NULL"


def load_seen_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The seed ledger as a set of non-null keys; a missing ledger is an error."""
    return ledger.distinct_keys(Tables(spark, root).seen)


LOAD_SEEN_LEDGER_SQL = "SELECT DISTINCT job_url FROM seen_ledger WHERE job_url IS NOT NULL"


def orphan_ledger_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ledger keys that no landed hit or posting carries (exact compare).

    The carried keys are deduplicated before the anti joins, so a URL repeated
    across many hits costs one row per map task in the shuffle.
    """
    t = Tables(spark, root)
    keys = ledger.distinct_keys(t.seen)
    keys = keys.join(ledger.distinct_keys(t.hits), "job_url", "left_anti")
    return keys.join(ledger.distinct_keys(t.postings), "job_url", "left_anti")


ORPHAN_LEDGER_KEYS_SQL = """
SELECT DISTINCT job_url FROM seen_ledger s WHERE job_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM search_hits h WHERE h.job_url = s.job_url)
  AND NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_url = s.job_url)
"""


def url_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """URLs that differ only by case or surrounding white space.

    Exact key comparison treats each variant as its own posting; this report
    shows where that splits one posting into several keys.
    """
    hits = Tables(spark, root).hits.where(F.col("job_url").isNotNull())
    return (hits.groupBy(normalized_url(F.col("job_url")).alias("norm_url"))
            .agg(F.count_distinct("job_url").alias("variants"),
                 F.count(F.lit(1)).alias("hits"))
            .where(F.col("variants") >= 2))


URL_VARIANT_GROUPS_SQL = r"""
SELECT lower(regexp_replace(job_url, '^\s+|\s+$', '', 'g')) AS norm_url,
       count(DISTINCT job_url) AS variants, count(*) AS hits
FROM search_hits WHERE job_url IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT job_url) >= 2
"""


def posting_url_variants(spark: SparkSession, root: str) -> DataFrame:
    """Board postings returned under more than one exact URL.

    The same board posting can come back with tracking parameters, another case
    or trailing spaces; each such URL is a separate ledger key, so the posting
    can be published more than once. One row per (site, board_posting_id) with
    two or more distinct non-null URLs: how many URLs, and how many hits.
    """
    hits = (Tables(spark, root).hits.where(F.col("job_url").isNotNull()
                                           & F.col("board_posting_id").isNotNull())
            .select("site", "board_posting_id", "job_url"))
    return (hits.groupBy("site", "board_posting_id")
            .agg(F.count_distinct("job_url").alias("urls"), F.count(F.lit(1)).alias("hits"))
            .where(F.col("urls") >= 2))


POSTING_URL_VARIANTS_SQL = """
SELECT site, board_posting_id, count(DISTINCT job_url) AS urls, count(*) AS hits
FROM search_hits WHERE job_url IS NOT NULL AND board_posting_id IS NOT NULL
GROUP BY site, board_posting_id HAVING count(DISTINCT job_url) >= 2
"""
