"""Searching: the request grid, and answering searches from landed postings.

A search is one configured title in one configured location. A posting answers
a search when its location equals the search location exactly and its title
contains the search title, ignoring case. Searches overlap ("Data Engineer" is
contained in "Senior Data Engineer"), so one posting can answer several.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import clean
from .sizing import CONFIG_MAX_ROWS, broadcast_if_small, row_count_at_most

# The board that cannot serve the configured country; it is removed from the
# site list wherever it appears (an exact, case-sensitive compare).
DEFAULT_EXCLUDED_SITES = ("glassdoor",)


def search_grid(titles: DataFrame, locations: DataFrame) -> DataFrame:
    """Every title x location request, title first, with both ordinals.

    The grid is by definition the product of two configuration lists. Each list is
    numbered on its own, and a request's position follows from the two numbers. The
    location list is attached to every title row as one array (a scalar subquery) and
    exploded, so no join of two tables is formed.
    """
    loc_list = locations.select(F.sort_array(F.collect_list(
        F.struct("location_idx", "search_location"))).alias("locations")).scalar()
    numbered = titles.withColumn("_title", F.row_number().over(Window.orderBy("title_idx")) - 1)
    grid = numbered.select("title_idx", "search_title", "_title", F.size(loc_list).alias("_n"),
                           F.posexplode(loc_list).alias("_pos", "_loc"))
    return grid.select("title_idx", "search_title", "_loc.location_idx", "_loc.search_location",
                       (F.col("_title") * F.col("_n") + F.col("_pos")).cast("int").alias("grid_pos"))


def kept_sites(sites: DataFrame, exclude: Sequence[str] = DEFAULT_EXCLUDED_SITES) -> DataFrame:
    """Enabled boards minus every excluded entry (case-sensitive), one row per site."""
    return (sites.where(F.col("enabled") & ~F.col("site").isin(*exclude))
            .select("site").distinct())


def filter_sites(df: DataFrame, sites: DataFrame,
                 exclude: Sequence[str] = DEFAULT_EXCLUDED_SITES) -> DataFrame:
    """Rows whose ``site`` is a kept board (a semi join with the small site list)."""
    keep = broadcast_if_small(kept_sites(sites, exclude))
    return df.join(keep, on="site", how="left_semi").select(*df.columns)


def within_lookback(ts: Column, as_of: Column, hours: Column | int) -> Column:
    """``as_of - hours <= ts < as_of``."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    start = as_of - F.make_dt_interval(F.lit(0), h)
    return (ts >= start) & (ts < as_of)


def as_of_literal(as_of: dt.datetime | str) -> Column:
    value = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return F.lit(value).cast("timestamp_ntz")


def filter_recent(df: DataFrame, as_of: dt.datetime | str, hours: int,
                  ts_col: str = "listed_at") -> DataFrame:
    """Rows listed within ``hours`` before ``as_of``; null times pass.

    A plain range predicate, so Parquet statistics can skip row groups.
    """
    if hours <= 0:
        raise ValueError("hours must be positive")
    ts = F.col(ts_col)
    return df.where(ts.isNull() | within_lookback(ts, as_of_literal(as_of), hours))


# Salts used when the grid is too large to broadcast: each location's postings
# are spread over this many tasks.
MATCH_SALTS = 64


def match_searches(postings: DataFrame, grid: DataFrame,
                   broadcast_rows: int = CONFIG_MAX_ROWS, salts: int = MATCH_SALTS) -> DataFrame:
    """Pair every posting with every search it answers.

    An equi join on the location, refined by a case-insensitive containment test
    on the title; null titles or locations never match. The grid is broadcast
    when its row count is within ``broadcast_rows``. Otherwise the join is
    salted: locations are few, so a plain shuffle on the location would send
    each location's postings to one task; instead every posting gets one of
    ``salts`` salts from its id and every grid row is repeated once per salt.
    """
    g = grid.select("title_idx", "location_idx", "search_title", "search_location",
                    F.lower("search_title").alias("_needle"))
    if row_count_at_most(g, broadcast_rows):
        g = F.broadcast(g)
        cond = ((postings["location"] == g["search_location"])
                & F.contains(F.lower(postings["title"]), g["_needle"]))
        return postings.join(g, cond, "inner").drop("_needle")
    p = postings.withColumn("_salt", F.pmod(F.xxhash64("board_posting_id"), F.lit(salts)))
    gs = g.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                    F.lit(salts - 1).cast("bigint"))))
    cond = ((p["location"] == gs["search_location"]) & (p["_salt"] == gs["_salt"])
            & F.contains(F.lower(p["title"]), gs["_needle"]))
    return p.join(gs, cond, "inner").drop("_needle", "_salt")


def newest_listed() -> list[Column]:
    """Board result order: listed_at descending (nulls last), then posting id."""
    return [F.col("listed_at").desc_nulls_last(), F.col("board_posting_id").asc_nulls_last()]


def cap_newest(matches: DataFrame, n: int, by: Sequence[str] = ("title_idx", "location_idx"),
               rank_col: str = "rank_in_group") -> DataFrame:
    """The ``n`` newest matches per group (listed_at descending, then posting id).

    The rank filter lets Spark cut each group to ``n`` rows on the map side.
    """
    w = Window.partitionBy(*by).orderBy(*newest_listed())
    return (matches.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def search_arrival() -> list[Column]:
    """Arrival order of a run answered from landed postings: the search, then the
    order the board returns results in (newest first)."""
    return [F.col("title_idx").asc(), F.col("location_idx").asc(), *newest_listed()]


def answer_searches(postings: DataFrame, grid: DataFrame, sites: DataFrame,
                    as_of: dt.datetime | str, hours: int, cap: int) -> DataFrame:
    """The hits of one run answered from landed postings, before cleaning.

    Kept boards only, listed within the lookback (or undated), capped at the
    ``cap`` newest per search and board.
    """
    recent = filter_recent(filter_sites(postings, sites), as_of, hours)
    matched = match_searches(recent, grid)
    return cap_newest(matched, cap, by=("title_idx", "location_idx", "site")).drop("rank_in_group")


def clean_answers(hits: DataFrame) -> DataFrame:
    """First row per URL in search arrival order (null URLs one group), undated dropped."""
    firsts = clean.keep_first(hits, within=(), order_by=search_arrival())
    return clean.drop_undated(firsts)


def rank_snapshot(cleaned: DataFrame) -> DataFrame:
    """``newest_rank``: date_posted descending, ties by search arrival order."""
    return clean.with_newest_rank(cleaned, within=(), tie_break=search_arrival())


def tag_provenance(hits: DataFrame, titles: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace ``search_title`` / ``search_location`` with the configured values."""
    t = broadcast_if_small(titles.select("title_idx", F.col("search_title").alias("_title")))
    loc = broadcast_if_small(locations.select("location_idx",
                                              F.col("search_location").alias("_location")))
    tagged = hits.join(t, "title_idx", "left").join(loc, "location_idx", "left")
    return (tagged.withColumn("search_title", F.col("_title"))
            .withColumn("search_location", F.col("_location"))
            .select(*hits.columns))
