"""What each of several text filters removes, in every order in which they can be applied.

A document only matters through the set of filters that it fails, so the corpus shrinks to one cell
of counts for each such set and part. Each cell is then folded through all orders at once, and the
cells of a part are added up element by element.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.storage import table
from freshet.llm.text import NOT_SPACE, mix, slices, span_hashes, text_of, words

#: A: few words. B: few different words. C: many capitals. D: holds a mark. E: same text as a smaller doc_id.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, MARKS = 100, 80, 10, b"#$%&*|"

#: Every order, by the numbers of the filters.
ORDERS = list(permutations(range(len(FILTERS))))

#: Counts of each step of an order.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

_CAPITAL = np.isin(np.arange(256), range(0x41, 0x5B))
_MARK = np.isin(np.arange(256), list(MARKS))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def failures(column: pa.Array) -> np.ndarray:
    """For each text, a bit for each of the filters A to D that it fails."""
    parts = [np.empty(0, np.int32)]
    for _, data, offsets in slices(column):
        starts, ends, first = words(data, offsets, NOT_SPACE)
        texts = text_of(first, np.arange(len(starts)))
        different = np.unique(span_hashes(data, starts, ends) ^ mix(texts.astype(np.uint64)), return_index=True)[1]
        n_words, n_different = np.diff(first), np.bincount(texts[different], minlength=len(offsets) - 1)
        filled = offsets[1:] > offsets[:-1]

        capitals, characters, marks = np.zeros((3, len(filled)), np.int64)
        if filled.any():
            for out, kind in ((capitals, _CAPITAL), (characters, _FIRST_BYTE), (marks, _MARK)):
                out[filled] = np.add.reduceat(kind[data], offsets[:-1][filled], dtype=np.int64)
        failed = (
            n_words < MIN_WORDS,
            100 * n_different < MIN_DISTINCT_PERCENT * n_words,
            100 * capitals > MAX_CAPITAL_PERCENT * characters,
            marks > 0,
        )
        parts.append(sum(x.astype(np.int32) << i for i, x in enumerate(failed)))
    return np.concatenate(parts)


def failure_cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """part, mask (a bit for each filter failed) and the numbers of documents, of good ones and of toxic ones.

    Copies are summed up by text before they meet, so a text with many copies is no more work than others.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("text").append_column("mask", pa.array(failures(batch.column("text"))))

    text = F.coalesce("text", F.lit(""))
    keys = [F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("more_key")]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *keys, text.alias("text"))
    rows = rows.mapInArrow(judge, "doc_id long, part string, key long, more_key long, mask int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(F.max(F.coalesce(F.col(x) == 1, F.lit(False))).cast("long").alias(y) for x, y in (("quality", "good"), ("toxic", "toxic"))))
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])

    last = F.lit((1 << 63) - 1)
    copies = rows.groupBy("key", "more_key", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.coalesce(F.min("doc_id"), last).alias("least"))
    copies = copies.withColumn("first", (F.col("least") == F.min("least").over(Window.partitionBy("key", "more_key"))).cast("long"))
    split = F.array(
        F.struct("mask", F.col("first").alias("n")),
        F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("n") - F.col("first")).alias("n")),
    )
    cells = copies.select("part", "good", "toxic", F.inline(split)).where("n > 0")
    return cells.groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.col(x) * F.col("n")).alias(x) for x in ("good", "toxic")))


def _folded(cell: Column, orders: Column) -> Column:
    """A cell's COUNTS at each step of each order, one order after the other, with the step's filter."""

    def fails(number: Column) -> Column:
        return F.get(F.array(*(cell["mask"].bitwiseAND(1 << i) != 0 for i in range(len(FILTERS)))), number)

    def steps(order: Column) -> Column:
        def step(state: Column, number: Column) -> Column:
            here, again = fails(number) & ~state["gone"], fails(number) & state["gone"]
            gone = state["gone"] | here
            alone = fails(number) & (F.bit_count(cell["mask"]) == 1)
            weights = ((~gone, "n"), (here, "n"), (again, "n"), (alone, "n"), (here, "good"), (here, "toxic"))
            counts = [F.when(x, cell[n]).otherwise(0).alias(name) for name, (x, n) in zip(COUNTS, weights, strict=True)]
            return F.struct(gone.alias("gone"), F.concat(state["steps"], F.array(F.struct(number.alias("filter"), *counts))).alias("steps"))

        none = F.array().cast(f"array<struct<filter: int, {', '.join(f'{x}: bigint' for x in COUNTS)}>>")
        return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda x: x["steps"])

    return F.flatten(F.transform(orders, steps))


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per part, filter_order and step: how many documents the step's filter removes, and what else befalls it.

    part is a value of the column of that name, null as the empty string. kept counts the documents
    left after the step, removed those that it removes, redundant those that it would remove if they
    weren't gone already, unique_fails those that fail its filter alone, good_lost and toxic_lost the
    removed ones labelled so; shapley is what its filter removes in all orders together. Each part
    has all orders and steps, zeros included; without documents there are no rows. Null text is
    empty, and all empty texts are copies of one another. Of rows that repeat the smallest doc_id of
    a text within a part, one counts as the first.
    """
    cells = failure_cells(docs, labels, part).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    orders = F.expr(f"array({', '.join(f'array{x}' for x in ORDERS)})")

    def add(a: Column, b: Column) -> Column:
        return F.struct(a["filter"].alias("filter"), *((a[x] + b[x]).alias(x) for x in COUNTS))

    empty = F.struct(F.lit(0).alias("mask"), *(F.lit(0).cast("long").alias(x) for x in ("n", "good", "toxic")))
    summed = F.aggregate("cells", _folded(empty, orders), lambda total, cell: F.zip_with(total, _folded(cell, orders), add))
    rows = cells.select("part", summed.alias("steps")).select("part", F.posexplode("steps").alias("at", "found"))
    names = F.split(F.lit(",".join("".join(FILTERS[i] for i in x) for x in ORDERS)), ",")
    size = len(FILTERS)
    order = F.get(names, F.floor(F.col("at") / size).cast("int")).alias("filter_order")
    return rows.select("part", order, (F.col("at") % size + 1).cast("int").alias("step"), *(f"found.{x}" for x in COUNTS), F.sum("found.removed").over(Window.partitionBy("part", "found.filter")).alias("shapley"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit(table(spark, root, "documents"), table(spark, root, "labels"))
