"""Size checks for the sides of joins that are meant to be small.

Configuration tables (titles, locations, boards) are small by nature but are
still read from storage. Before such a side is broadcast, its row count is
checked against a bound; beyond the bound the hint is dropped and the caller
falls back to a shuffled (or salted) join, or stops where only a small side
makes sense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a configuration table that may be broadcast.
CONFIG_MAX_ROWS = 100_000
# Upper bound on rows of the runs table (run id and start time, about 16 bytes a
# row) that may be broadcast to the hits.
RUNS_MAX_ROWS = 5_000_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """Whether ``df`` has at most ``bound`` rows (reads at most bound + 1)."""
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, bound: int = CONFIG_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``bound``, else ``df``."""
    return F.broadcast(df) if row_count_at_most(df, bound) else df
