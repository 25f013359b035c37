"""Keys, the seen-URL ledger and the unseen filter.

The ledger is a set of non-null URLs, compared exactly (case, spaces and query
strings all matter). A row is *unseen* when its URL is null or not in the
ledger, so rows without a URL are new every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "job_url"


def require_key(df: DataFrame, key: str = KEY) -> None:
    if key not in df.columns:
        raise ValueError(f"input has no {key!r} column")


def project_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """The non-null keys of every row, repeats kept."""
    require_key(df, key)
    return df.select(key).where(F.col(key).isNotNull())


def distinct_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct non-null keys (partial and final hash aggregate)."""
    return project_keys(df, key).distinct()


def union_keys(*frames: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct union of the non-null keys of several frames."""
    parts = [project_keys(f, key) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def filter_unseen(batch: DataFrame, ledger_keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``batch`` whose key is null or not in ``ledger_keys``.

    A left anti join: null keys never match, so they pass; repeated rows and
    repeated keys all pass. No broadcast hint is given because the ledger only
    grows: Spark broadcasts it when its measured size allows and otherwise
    sort-merges both sides on the key.
    """
    require_key(batch, key)
    keys = ledger_keys.select(key).where(F.col(key).isNotNull())
    return batch.join(keys, on=key, how="left_anti").select(*batch.columns)


def seen_marker(ledger_keys: DataFrame, key: str = KEY, flag: str = "_seen") -> DataFrame:
    """Distinct ledger keys with a ``True`` marker, for left joins that count."""
    return distinct_keys(ledger_keys, key).withColumn(flag, F.lit(True))
