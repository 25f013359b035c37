"""File layout of partitioned writes.

Writing a DataFrame with ``partitionBy(run)`` straight away makes every task
write one file into every run folder it holds rows for: many small files that
are slow to list and read. Range-partitioning on ``(run, key)`` first gives each
task a contiguous slice of runs, so a small run becomes one file while a very
large run still spreads over several tasks (and files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def clustered(df: DataFrame, by: Sequence[str], within: Sequence[str] = (),
              partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``by`` then ``within``, ready for ``partitionBy(by)``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *by, *within)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str],
                      within: Sequence[str] = (), dynamic: bool = True) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
    writer = clustered(df, by, within).write.mode("overwrite").partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def exists(spark, path: str) -> bool:
    """Whether a Parquet dataset exists at ``path``.

    Only a missing path counts as absent; a folder without data files counts as
    present, and any other read error (a corrupt file, say) is raised rather than
    taken for absence, so state is never rebuilt over data that failed to read.
    """
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text:
            return False
        if "UNABLE_TO_INFER_SCHEMA" in text:
            return True
        raise
