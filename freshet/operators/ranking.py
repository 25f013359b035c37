"""Row numbers within groups that may be very large.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each group in one task,
so a group holding a large share of all rows (one run of a very busy collector)
would be ranked by a single task. :func:`rank_within` gives the same numbers
while spreading every group over many tasks:

1. range-partition the rows on ``(g, o)`` and sort each partition, so a large
   group spans several partitions, each holding a contiguous slice of it;
2. tag every row with its partition and its position after the sort, and
   checkpoint, so that the tags stay the same if a stage is recomputed;
3. count the rows of every (partition, group) slice; a running sum over the
   slices of each group, in partition order, gives each slice's offset (this
   table has at most partitions + groups rows);
4. rank = offset + position within the slice + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank_col: str,
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = 1, 2, ... within each ``by`` group in ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in by] + list(order)
    ordered = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = (ordered.withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    slices = tagged.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_pos").alias("_first_pos"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(offsets.select("_slice", *by, "_offset", "_first_pos"),
                         on=["_slice", *by], how="inner")
    rank = F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1
    return (joined.withColumn(rank_col, rank.cast("int"))
            .drop("_slice", "_pos", "_offset", "_first_pos"))


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over all rows before each row in ``order``.

    Same slicing as :func:`rank_within`: range-partition and checkpoint, a running
    sum within each slice, and per-slice offsets. Only the slice totals, one
    number per partition, come back to the driver to be added up in order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    totals = {r["_slice"]: r["_t"] or 0 for r in
              tagged.groupBy("_slice").agg(F.sum(value).alias("_t")).collect()}
    offsets, running = [], 0
    for s in range(max(totals, default=-1) + 1):
        offsets.append(running)
        running += totals.get(s, 0)
    offset = (F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_slice") + 1)
              if offsets else F.lit(0))
    within = Window.partitionBy("_slice").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(within), F.lit(0))
    return (tagged.withColumn(out, (offset + local).cast("bigint"))
            .drop("_slice", "_pos"))
