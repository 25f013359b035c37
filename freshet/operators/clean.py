"""Cleaning a run's hits into its raw snapshot.

A run's hits arrive in search order: ``(title_idx, location_idx, row_pos)``.
Cleaning keeps the first row of every URL within the run (all null URLs form one
group, as a plain group-by does), and only then drops rows without a posting
date. The order matters: a URL whose first copy is undated is lost from the run
even when a later copy carries a date.

Keeping the first row is a ``row_number() == 1`` filter over the URL group.
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so every
map task already reduces each (run, URL) group to one row; a URL that holds a
large share of all hits (a promoted posting found by every search) therefore
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "job_url"
RUN = "run_id"
DATE = "date_posted"

# The order in which a run's hits arrived: search title, search location, then
# the position within that search's result.
ARRIVAL_ORDER = ("title_idx", "location_idx", "row_pos")
# Tie-breakers for rows that share an arrival position (a retried request can
# return a second row at the same position, or a board can return near copies).
# They make the order total, so the row kept is the same on every run and
# every task retry; exact duplicate rows tie, and either copy is the same row.
ARRIVAL_TIEBREAK = (
    "request_id", "board_posting_id", "fetched_at", "date_posted", "job_url_direct", "site",
    "title", "company", "company_url", "location", "job_type", "listed_at", "is_remote",
    "job_interval", "min_amount", "max_amount", "currency", "search_title",
    "search_location", "description", "emails",
)
# The leading tie-breakers, up to the posting date. Rows that tie on arrival and
# on these have the same date, so reports that only count kept or undated rows
# can order by these columns alone and leave the wide text columns unread.
LIGHT_TIEBREAK = ("request_id", "board_posting_id", "fetched_at", "date_posted")


def slim(df: DataFrame, *keep: str) -> DataFrame:
    """Only the columns a report over the first copies needs.

    Keeps the run, the key, the arrival order and ``keep``, and of the
    tie-breakers the prefix up to the last ``keep`` column that is one (at least
    the light ones). Rows that tie on that prefix agree on every ``keep``
    column, so counts over ``keep`` come out as with the full order.
    """
    light = len(LIGHT_TIEBREAK) - 1
    last = max([ARRIVAL_TIEBREAK.index(c) for c in keep if c in ARRIVAL_TIEBREAK] + [light])
    cols = [RUN, KEY, *ARRIVAL_ORDER, *ARRIVAL_TIEBREAK[:last + 1], *keep]
    return df.select(*dict.fromkeys(c for c in cols if c in df.columns))


def _order_cols(df: DataFrame, order_by: Sequence[str | Column]) -> list[Column]:
    cols = []
    for c in order_by:
        if isinstance(c, Column):
            cols.append(c)
        elif c in df.columns:
            cols.append(F.col(c).asc_nulls_last())
    return cols


def arrival_order(df: DataFrame) -> list[Column]:
    """Arrival order plus the tie-breakers present in ``df``."""
    return _order_cols(df, ARRIVAL_ORDER + ARRIVAL_TIEBREAK)


def arrival_key(df: DataFrame) -> Column:
    """Arrival order as one struct, for ``min`` in aggregations.

    Each column is preceded by its null flag so that nulls sort last, as in
    :func:`arrival_order`.
    """
    parts = []
    for c in ARRIVAL_ORDER + ARRIVAL_TIEBREAK:
        if c in df.columns:
            parts += [F.col(c).isNull().alias(f"{c}_is_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def keep_first(df: DataFrame, key: str = KEY, within: Sequence[str] = (RUN,),
               order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep the first whole row of every ``key`` group within ``within``.

    Null keys form one group. The row kept is the first in ``order_by``
    (default: arrival order).
    """
    if key not in df.columns:
        raise ValueError(f"input has no {key!r} column")
    order = _order_cols(df, order_by) if order_by is not None else arrival_order(df)
    w = Window.partitionBy(*within, key).orderBy(*order)
    return (df.withColumn("_copy_no", F.row_number().over(w))
              .where(F.col("_copy_no") == 1)
              .drop("_copy_no"))


def drop_undated(df: DataFrame, date_col: str = DATE) -> DataFrame:
    """Drop rows with a null date; a no-op when the column is absent."""
    if date_col not in df.columns:
        return df
    return df.where(F.col(date_col).isNotNull())


def clean_runs(hits: DataFrame, key: str = KEY, date_col: str = DATE,
               within: Sequence[str] = (RUN,)) -> DataFrame:
    """Each run's raw snapshot: first copy per URL, then undated rows dropped."""
    return drop_undated(keep_first(hits, key=key, within=within), date_col)


def newest_order(df: DataFrame, date_col: str = DATE,
                 tie_break: Sequence[str | Column] | None = None) -> list[Column]:
    """Newest first by ``date_col``, ties by arrival order."""
    ties = _order_cols(df, tie_break) if tie_break is not None else arrival_order(df)
    return [F.col(date_col).desc_nulls_last(), *ties]


def with_newest_rank(df: DataFrame, within: Sequence[str] = (RUN,), date_col: str = DATE,
                     tie_break: Sequence[str | Column] | None = None,
                     rank_col: str = "newest_rank") -> DataFrame:
    """Number each group's rows from 1, newest first (the raw snapshot's order)."""
    w = Window.partitionBy(*within).orderBy(*newest_order(df, date_col, tie_break))
    return df.withColumn(rank_col, F.row_number().over(w))


def newest(df: DataFrame, n: int, within: Sequence[str] = (RUN,), date_col: str = DATE,
           tie_break: Sequence[str | Column] | None = None,
           rank_col: str = "newest_rank") -> DataFrame:
    """The ``n`` newest rows of each group, with their rank.

    The rank filter right above the window lets Spark cut every group to ``n``
    rows on the map side before the shuffle.
    """
    ranked = with_newest_rank(df, within, date_col, tie_break, rank_col)
    return ranked.where(F.col(rank_col) <= n)


PREVIEW_COLUMNS = ("site", "title", "company", "location", "job_type", "date_posted")


def concat_results(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name; columns a frame lacks are null.

    Empty inputs contribute no rows. Columns whose types differ between frames
    are cast to string first, so text and numbers can meet in one column.
    """
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError("no results to concatenate")
    types: dict[str, set[str]] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    mixed = {c for c, ts in types.items() if len(ts) > 1}
    cast = [f.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c)
                       for c in f.columns]) for f in frames]
    out = cast[0]
    for f in cast[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
