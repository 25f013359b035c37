"""Approximate reports: one pass, mergeable sketches, bounded memory.

Distinct counts use HLL sketches (``hll_sketch_agg``), which can also be stored
per day and merged with ``hll_union_agg`` instead of rescanning history. Heavy
hitters use the frequent-items sketch behind ``approx_top_k``. Both aggregate
partially on the map side, so skewed keys never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, ledger
from ..sources.tables import Tables

# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error.
HLL_LG_K = 14
# Items the frequent-items sketch tracks; its count error is a few ten-thousandths
# of the rows counted.
TOP_K_TRACKED = 10_000


def approx_distinct_urls_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null URLs per board over all landed hits."""
    hits = Tables(spark, root).hits.select("site", "job_url")
    sketches = hits.groupBy("site").agg(F.hll_sketch_agg("job_url", HLL_LG_K).alias("sketch"))
    est = F.hll_sketch_estimate("sketch")
    return sketches.select("site", est.alias("approx_urls")).where(F.col("approx_urls") > 0)


def approx_ledger_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys of the ledger after the whole history."""
    t = Tables(spark, root)
    cleaned = clean.clean_runs(clean.slim(t.hits))
    keys = ledger.project_keys(t.seen).unionByName(ledger.project_keys(cleaned))
    return keys.agg(F.hll_sketch_estimate(F.hll_sketch_agg("job_url", HLL_LG_K))
                    .alias("approx_keys"))


def approx_top_companies(spark: SparkSession, root: str, k: int = 20,
                         min_share: float = 0.0125) -> DataFrame:
    """Companies with the most landed hits, estimated in one pass.

    Lists at most ``k`` companies whose estimated share of the rows with a
    company is at least ``min_share``.
    """
    hits = Tables(spark, root).hits.where(F.col("company").isNotNull()).select("company")
    agg = hits.agg(F.count(F.lit(1)).alias("n"),
                   F.expr(f"approx_top_k(company, {int(k)}, {TOP_K_TRACKED})").alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return (items.select(F.col("t.item").alias("company"),
                         F.col("t.count").cast("bigint").alias("est_rows"), "n")
            .where(F.col("est_rows") >= F.col("n") * F.lit(min_share))
            .select("company", "est_rows"))
