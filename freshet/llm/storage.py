"""Tables that jobs read and the intermediate tables that they write to shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.session import checkpoint_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_path(spark: SparkSession, label: str) -> str:
    """A path below the session's checkpoint folder that nothing else uses."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once to shared storage and read back: later steps don't compute it again."""
    path = new_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once even where `use` refers to it in inner functions."""
    return F.transform(F.array(value), lambda x: use(x))[0]


#: Elements that `running` folds at once.
TOGETHER = 256


def running(values: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The state, of the SQL type `kind`, after each element of an array, where step(state, element) is the next one.

    An array that grows in a fold is copied at every step; folding some elements at a time keeps the copies short.
    """

    def fold(inputs: Column, before: Column, out: str, use: Callable[[Column, Column], Column], last: Callable[[Column], Column]) -> Column:
        def grow(state: Column, x: Column) -> Column:
            return bound(use(state["last"], x), lambda new: F.struct(last(new).alias("last"), F.concat(state["out"], F.array(new)).alias("out")))

        return F.aggregate(inputs, F.struct(before.cast(kind).alias("last"), F.array().cast(out).alias("out")), grow, lambda x: x["out"])

    def part(before: Column, i: Column) -> Column:
        return fold(F.slice(values, i * TOGETHER + 1, F.lit(TOGETHER)), before, f"array<{kind}>", lambda state, x: step(state, x).cast(kind), lambda new: new)

    parts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / TOGETHER).cast("int"))
    states = F.flatten(fold(parts, start, f"array<array<{kind}>>", part, lambda new: F.element_at(new, -1)))
    return F.when(F.size(values) > 0, states).otherwise(F.array().cast(f"array<{kind}>"))


#: Bits of a hash's place in a filter at least and at most, and bits more than the number of hashes in it has.
FILTER_BITS, MOST_FILTER_BITS, SPARE_BITS = 24, 29, 4


class HashFilter(NamedTuple):
    """A bit for the upper `bits` bits of each hash of a set; hashes without theirs are not in it.

    Tasks hold their rows against it before a shuffle. It grows with the set up to 64 MB; larger sets
    let more rows through that an exact comparison then drops.
    """

    words: np.ndarray
    bits: int

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may be in the set."""
        slot = hashes.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def hash_filter(df: DataFrame, column: str) -> HashFilter:
    """The filter of a column of 64-bit hashes."""
    bits = min(MOST_FILTER_BITS, max(FILTER_BITS, df.count().bit_length() + SPARE_BITS))
    slots = df.select(F.shiftrightunsigned(column, 64 - bits).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")).toArrow()
    out = np.zeros((1 << bits) // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return HashFilter(out.view(np.uint64), bits)
