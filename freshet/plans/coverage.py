"""What the configured searches cover: full requests, periods missed, postings each adds, and pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import search_phrase
from ..operators import search
from ..operators.sizing import RUNS_MAX_ROWS, broadcast_if_small
from ..session import new_state_dir
from ..sources.tables import Tables
from .searching import DEFAULT_CAP, MATCHES_CTE, grid

SEARCH = ("title_idx", "location_idx")


def build_search_requests(spark: SparkSession, root: str, hours: int = 24,
                          cap: int = DEFAULT_CAP) -> DataFrame:
    """Every request of a run with all that a board is sent, country included."""
    t = Tables(spark, root)
    kept = t.sites.where(F.col("enabled") & ~F.col("site").isin(*search.DEFAULT_EXCLUDED_SITES))
    ordered = F.array_sort(F.collect_list(F.struct("site_idx", "site")))
    sites = kept.agg(F.transform(ordered, lambda x: x["site"]).alias("sites")).first()["sites"]
    countries = broadcast_if_small(t.locations.select("location_idx", "country"))
    return grid(t).join(countries, "location_idx").select(
        "title_idx", "location_idx",
        F.array(*[F.lit(x) for x in sites]).cast("array<string>").alias("sites"),
        F.col("search_title").alias("search_term"),
        search_phrase(F.col("search_title"), F.col("search_location"), F.lit(hours))
        .alias("search_phrase"),
        F.col("search_location").alias("location"), "country",
        F.lit(cap).alias("results_wanted"), F.lit(hours).alias("hours_old"))


BUILD_SEARCH_REQUESTS_SQL = """
SELECT title_idx, location_idx,
       coalesce((SELECT list(site ORDER BY site_idx) FROM job_sites
                 WHERE enabled AND site <> 'glassdoor'), []) AS sites,
       search_title AS search_term,
       search_title || ' jobs in ' || search_location || ' last 24 hours' AS search_phrase,
       search_location AS location, country, 20 AS results_wanted, 24 AS hours_old
FROM search_titles, search_locations
"""


def search_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods of the history that no successful request of a search looked back on.

    A request covers its lookback before the run's start. Repeated periods are dropped before
    they meet, so a search brings one row per run to the window that finds where none reaches.
    """
    t = Tables(spark, root)
    searches = broadcast_if_small(grid(t).drop("grid_pos"))
    runs = broadcast_if_small(t.runs.select("run_id", "started_at"), RUNS_MAX_ROWS)
    asked = t.requests.where("error is null and hours_old > 0").select("run_id", *SEARCH, "hours_old")
    start = F.col("started_at") - F.make_dt_interval(hours=F.col("hours_old"))
    covered = asked.join(runs, "run_id").select(*SEARCH, start.alias("start"), F.col("started_at").alias("end"))

    # Two empty periods, at either end of the history, close the gaps there.
    first, last = (t.runs.select(f("started_at")).scalar() for f in (F.min, F.max))
    for edge in (first, last):
        covered = covered.unionByName(searches.select(*SEARCH, edge.alias("start"), edge.alias("end")))
    earlier = Window.partitionBy(*SEARCH).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = covered.distinct().withColumn("reached", F.max("end").over(earlier))
    gaps = reached.select(*SEARCH, F.greatest("reached", first).alias("gap_start"), F.col("start").alias("gap_end"))
    return gaps.where("gap_start < gap_end").join(searches, [*SEARCH]).select(
        *SEARCH, "search_title", "search_location", "gap_start", "gap_end")


SEARCH_COVERAGE_GAPS_SQL = """
WITH grid AS (SELECT * FROM search_titles, search_locations),
covers AS (
  SELECT q.title_idx, q.location_idx, r.started_at - q.hours_old * INTERVAL 1 HOUR AS a,
         r.started_at AS b
  FROM search_requests q JOIN search_runs r USING (run_id)
  WHERE q.error IS NULL AND q.hours_old > 0),
ends AS (SELECT min(started_at) AS first, max(started_at) AS last FROM search_runs),
starts AS (
  SELECT title_idx, location_idx, b AS p FROM covers
  UNION SELECT title_idx, location_idx, first FROM grid, ends)
SELECT g.title_idx, g.location_idx, g.search_title, g.search_location, s.p AS gap_start,
       least(ends.last, coalesce(min(n.a), ends.last)) AS gap_end
FROM grid g JOIN starts s USING (title_idx, location_idx) CROSS JOIN ends
LEFT JOIN covers n ON n.title_idx = g.title_idx AND n.location_idx = g.location_idx AND n.a > s.p
WHERE s.p < ends.last AND NOT EXISTS (
  SELECT 1 FROM covers c WHERE c.title_idx = g.title_idx AND c.location_idx = g.location_idx
    AND c.a <= s.p AND s.p < c.b)
GROUP BY g.title_idx, g.location_idx, g.search_title, g.search_location, s.p, ends.last
"""


def search_cover_order(spark: SparkSession, root: str) -> DataFrame:
    """Searches in the order of how many URLs each adds to those before it.

    URLs found by the same searches are counted together first. Every step then sums up the
    groups that no chosen search has found; only one count per search comes to the driver.
    """
    hits = Tables(spark, root).hits.select(F.struct(*SEARCH).alias("search"), "job_url")
    found = hits.distinct().groupBy("job_url").agg(F.array_sort(F.collect_set("search")).alias("searches"))
    path = new_state_dir(spark, "url-groups") + "/groups"
    urls = F.count("job_url").alias("urls")
    found.select("searches", "job_url").groupBy("searches").agg(urls).write.parquet(path)
    groups = spark.read.parquet(path)

    def counts(left: DataFrame) -> dict[tuple[int, int], int]:
        rows = left.select(F.explode("searches").alias("search"), "urls").groupBy("search").agg(F.sum("urls").alias("urls"))
        return {tuple(r["search"]): r["urls"] for r in rows.collect()}

    total = added = counts(groups)
    order, left, covered = [], groups, 0
    while len(order) < len(total):
        rest = [x for x in total if x not in {tuple(r[1:3]) for r in order}]
        best = min(rest, key=lambda x: (-added.get(x, 0), x))
        covered += added.get(best, 0)
        order.append((len(order) + 1, *best, total[best], added.get(best, 0), covered))
        if added.get(best, 0):
            chosen = F.struct(*[F.lit(v).cast("int").alias(n) for n, v in zip(SEARCH, best, strict=True)])
            left = left.where(~F.array_contains("searches", chosen))
            added = counts(left)
    return spark.createDataFrame(order, "position int, title_idx int, location_idx int, urls bigint, "
                                        "added_urls bigint, covered_urls bigint")


def pay_by_search(spark: SparkSession, root: str) -> DataFrame:
    """Median advertised pay of each search's postings, by currency and interval.

    A posting's pay is the mean of its two amounts, or the one that is present.
    """
    t = Tables(spark, root)
    low, high = (F.nanvl(F.col(x), F.lit(None).cast("double")) for x in ("min_amount", "max_amount"))
    pay = F.coalesce((low + high) / 2, low, high)
    offers = t.postings.select("board_posting_id", "title", "location", "currency", "job_interval",
                               pay.alias("pay")).where("pay is not null")
    return (search.match_searches(offers, grid(t))
            .groupBy(*SEARCH, "search_title", "search_location", "currency", "job_interval")
            .agg(F.count("*").alias("postings"), F.median("pay").alias("median_pay")))


PAY_BY_SEARCH_SQL = f"""
WITH {MATCHES_CTE},
amounts AS (
  SELECT *, CASE WHEN isnan(min_amount) THEN NULL ELSE min_amount END AS low,
         CASE WHEN isnan(max_amount) THEN NULL ELSE max_amount END AS high FROM matches)
SELECT title_idx, location_idx, search_title, search_location, currency, job_interval,
       count(*) AS postings, median(coalesce((low + high) / 2, low, high)) AS median_pay
FROM amounts WHERE coalesce(low, high) IS NOT NULL
GROUP BY ALL
"""
