"""Benchmark decontamination: documents that hold passages of benchmark items.

A passage is a window of consecutive item words. Finding windows whole in documents is a
set-containment join with a prefix filter: a document that contains a window contains all its
shingles, so looking for the rarest one is enough. Rarity is counted over the whole corpus.
Candidates that leave too few words on either side of that shingle are dropped by position and
length; the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.storage import HashFilter, hash_filter, stored, table
from freshet.llm.text import ALPHANUMERIC, LOWER, joined, slices, span_hashes, text_of, whole_windows, window_hashes, words

#: Words in a window, and in the shingles that windows are looked up by.
WINDOW_WORDS, SHINGLE_WORDS = 10, 3


def item_shingles(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Each window of each item with each of its shingles: item_id, window, n_words, at, shingle, size."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("item_id").to_pylist(), []
            for row, data, offsets in slices(batch.column("text")):
                data = LOWER[data]
                starts, ends, first = words(data, offsets, ALPHANUMERIC)
                hashes = span_hashes(data, starts, ends)
                for k in range(len(offsets) - 1):
                    own = hashes[first[k] : first[k + 1]]
                    texts = [data[a:b].tobytes().decode() for a, b in zip(starts[first[k] : first[k + 1]], ends[first[k] : first[k + 1]], strict=True)]
                    n = min(window, len(own))
                    size = min(shingle, n)
                    found = window_hashes(own, size).view(np.int64).tolist() if n else []
                    rows += [(ids[row + k], " ".join(texts[i : i + n]), n, at, found[i + at], size) for i in range(len(own) - n + 1 if n else 0) for at in range(n - size + 1)]
            if rows:
                types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["item_id", "window", "n_words", "at", "shingle", "size"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(split, "item_id long, window string, n_words int, at int, shingle long, size int")


def shingle_filter(shingles: DataFrame) -> tuple[HashFilter, list[int]]:
    """The filter of hashed shingles, and their sizes in words."""
    return hash_filter(shingles, "shingle"), sorted(x["size"] for x in shingles.select("size").distinct().collect())


def _matches(data: np.ndarray, offsets: np.ndarray, bits: HashFilter, sizes: list[int]):
    """Words of the texts, and (size, first words, hashes) of their shingles that pass the filter."""
    starts, ends, first = words(data, offsets, ALPHANUMERIC)
    hashes, found = span_hashes(data, starts, ends), []
    for size in sizes:
        shingles = window_hashes(hashes, size)
        at = np.flatnonzero(bits.passes(shingles))
        at = at[np.isin(at, whole_windows(first, size))]
        found.append((size, at, shingles[at].view(np.int64)))
    return starts, ends, first, found


def shingle_counts(docs: DataFrame, bits: HashFilter, sizes: list[int]) -> DataFrame:
    """How often shingles that pass the filter occur in all documents: shingle, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                *_, found = _matches(LOWER[data], offsets, bits, sizes)
                values, n = np.unique(np.concatenate([np.empty(0, np.int64), *(x[2] for x in found)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def candidates(docs: DataFrame, bits: HashFilter, sizes: list[int], window: int) -> DataFrame:
    """Each document's number of words and its shingles that pass the filter, with the words around them."""
    place = "array<struct<shingle: long, at: long, before: int, context: string>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("context", pa.string())]))
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                data = LOWER[data]
                starts, ends, first, found = _matches(data, offsets, bits, sizes)
                places: list[list] = [[] for _ in offsets[1:]]
                for size, at, shingles in found:
                    texts = text_of(first, at)
                    low, high = np.maximum(first[texts], at - (window - size)), np.minimum(first[texts + 1], at + window)
                    for text, position, a, b, shingle in zip(texts.tolist(), at.tolist(), low.tolist(), high.tolist(), shingles.tolist(), strict=True):
                        context = joined(data[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])[0][:-1]
                        places[text].append({"shingle": shingle, "at": position - int(first[text]), "before": position - a, "context": context.tobytes().decode()})
                part = batch.slice(row, len(places))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(np.diff(first)), pa.array(places, kind)], ["doc_id", "text_key", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(find, f"doc_id long, text_key long, n_words long, places {place}")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit, n_items, items_sha256 and contaminated.

    Words are lower-cased runs of letters, digits and characters beyond ASCII. An item shorter
    than a window is one window; one without words has none. `n_hit` counts the document words
    inside any occurrence of a window. Null texts have no words. An item without an id counts
    towards `n_hit` alone. Repeated documents each get their row.
    """
    shingles = item_shingles(items, window, shingle)
    counts = shingle_counts(docs, *shingle_filter(shingles))
    # A shingle that no document has can't be the rarest of a window that occurs.
    rarest = Window.partitionBy("item_id", "window").orderBy(F.coalesce("n", F.lit(0)), "shingle", "at")
    prefixes = stored(
        shingles.join(counts, "shingle", "left").withColumn("order", F.row_number().over(rarest)).where("order = 1 and n > 0").select("item_id", "window", F.col("n_words").alias("size_words"), F.col("at").alias("at_window"), "shingle", "size"),
        "benchmark-prefixes",
    )
    found = stored(candidates(docs, *shingle_filter(prefixes), window).withColumn("row", F.monotonically_increasing_id()), "contamination-candidates")

    begin = F.col("before") - F.col("at_window")
    same = F.array_join(F.slice(F.split("context", " "), begin + 1, F.col("size_words")), " ") == F.col("window")
    hits = found.select("row", F.inline("places")).join(prefixes, "shingle").where(begin >= 0).where(same)
    span = F.struct((F.col("at") - F.col("at_window")).alias("a"), (F.col("at") - F.col("at_window") + F.col("size_words")).alias("b"))
    by_doc = hits.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    union = F.expr("aggregate(spans, struct(0L as n, 0L as b), (s, x) -> struct(s.n + greatest(0L, x.b - greatest(s.b, x.a)) as n, greatest(s.b, x.b) as b), s -> s.n)")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return found.join(by_doc, "row", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce(union, F.lit(0)).alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ",").cast("binary"), 256).alias("items_sha256"), F.col("spans").isNotNull().alias("contaminated"),
    )


def uncontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    hit = contamination(docs, items).where("contaminated").select("text_key").distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["text_key"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document held against all items of the benchmark table."""
    return contamination(table(spark, root, "documents"), table(spark, root, "benchmark")).drop("text_key")
