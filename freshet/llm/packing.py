"""Packing documents into training sequences while holding a mixture of sources.

Sources queue up their documents and are served by deficit round-robin: in every window each
source earns its share of the window's tokens, sends packets while its credit lasts and carries
the rest to the next window. The packet that ends at token `e` of a queue is thus sent in window
`ceil(e / quantum)`, which needs no loop over windows: running totals give every packet its place,
and the credit carries over between partitions by the same sums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.storage import stored, table
from freshet.llm.tokens import encoded, encoder, vocabulary

#: Ranges into which every queue is split for its running total, and windows summed up together.
QUEUE_PARTS, WINDOWS_TOGETHER = 4096, 128


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """doc_id, source, n_tokens and ids (binary, 2 or 4 bytes an id) of every document, closed by `end_id`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, places in encoded(batch.column("text"), tokenizer, end_id):
                n, raw = len(places) - 1, np.ascontiguousarray(ids)
                binary = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((places * raw.itemsize).astype(np.int32)), pa.py_buffer(raw)])
                part = batch.slice(row, n)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), pa.array(np.diff(places)), binary], ["doc_id", "source", "n_tokens", "ids"])
        # Packing is one stage of many, and idle workers would keep this memory from the others.
        encoder(tokenizer).forget()

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(rows, "doc_id long, source string, n_tokens long, ids binary")


def _running(df: DataFrame, groups: list[str], part: Column, order: list[str], value: str, name: str) -> DataFrame:
    """The total of `value` before each row, by `groups`, in the order of `part`, then `order`."""
    df = df.withColumn("_part", part)
    totals = df.groupBy(*groups, "_part").agg(F.sum(value).alias("_total"))
    before = F.sum("_total").over(Window.partitionBy(*groups).orderBy("_part")) - F.col("_total")
    totals = totals.select(*groups, "_part", before.alias("_before"))
    within = F.sum(value).over(Window.partitionBy(*groups, "_part").orderBy(*order)) - F.col(value)
    return df.withColumn("_within", within).join(totals, [*groups, "_part"]).withColumn(name, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")


def _quanta(packets: DataFrame, weights: dict[str, float] | None, window: int) -> DataFrame:
    """Tokens that each source earns in a window."""
    sizes = packets.groupBy("source").agg(F.sum("length").alias("tokens"))
    weights = weights or {}
    rest = 1 - sum(weights.values())
    if rest < -1e-9 or any(x <= 0 for x in weights.values()):
        raise ValueError("weights must be positive and sum to 1 at most")
    given = F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("source")) if weights else F.lit(None).cast("double")
    others = F.sum(F.when(given.isNull(), F.col("tokens"))).over(Window.partitionBy())
    # With nothing left for sources without a weight, they earn a token a window and end up last.
    return sizes.select("source", F.greatest(F.lit(1.0), window * F.coalesce(given, rest * F.col("tokens") / others)).alias("quantum"))


def pack(encoded_docs: DataFrame, length: int = 2048, window_sequences: int = 64, weights: dict[str, float] | None = None) -> DataFrame:
    """Cut encoded documents into sequences of `length` tokens, of which only the last may be shorter.

    `weights`: target share of tokens by source; sources without one share the rest by size, so
    that by default all queues last to the end. A window is `window_sequences` sequences. Up to the
    end of any window, a source has sent what it earned in all of them, or less than a sequence
    short of it, until its queue is empty. A single window can be further off its target when many
    sources wait for enough credit, the first one most of all. A null source is the queue of the empty
    name. Returns a row for each piece: doc_id, start (in its document), length, ids_crc32,
    doc_tokens, source, sequence_id and offset (in its sequence). An empty table gives none.
    """
    docs = stored(encoded_docs.withColumn("row", F.monotonically_increasing_id()), "encoded")
    packets = docs.select("row", F.coalesce("source", F.lit("")).alias("source"), "n_tokens", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(length))).alias("start"))
    packets = packets.select("row", "source", "start", F.least(F.lit(length), F.col("n_tokens") - F.col("start")).alias("length"))

    queued = _running(packets, ["source"], F.pmod(F.xxhash64("row"), F.lit(QUEUE_PARTS)), ["row", "start"], "length", "queued")
    queued = queued.join(_quanta(packets, weights, length * window_sequences), "source")
    turn = F.ceil((F.col("queued") + F.col("length")) / F.col("quantum")) - 1
    served = queued.select("row", "source", "start", "length", "queued", turn.alias("turn")).withColumn("all", F.lit(0))
    served = _running(served, ["all"], F.floor(F.col("turn") / WINDOWS_TOGETHER), ["turn", "source", "queued"], "length", "place")

    last = F.col("place") + F.col("length") - 1
    pieces = served.select("row", "start", "place", "length", F.explode(F.sequence(F.floor(F.col("place") / length), F.floor(last / length))).alias("sequence_id"))
    begin = F.greatest(F.col("place"), F.col("sequence_id") * length)
    end = F.least(F.col("place") + F.col("length"), (F.col("sequence_id") + 1) * length)
    piece = F.struct((F.col("start") + begin - F.col("place")).alias("start"), (end - begin).alias("length"), "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"))
    by_doc = pieces.groupBy("row").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return docs.join(by_doc, "row").select("doc_id", "source", "n_tokens", "ids", "pieces").mapInArrow(_cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, source string, sequence_id long, offset long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each document with the checksum of their ids; neighbours in a sequence are one piece."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "source", "sequence_id", "offset"]
    types = [pa.int64()] * 5 + [pa.string()] + [pa.int64()] * 2
    for batch in batches:
        out: list[tuple] = []
        for doc_id, source, n, raw, pieces in zip(*(batch.column(x) for x in ("doc_id", "source", "n_tokens", "ids", "pieces")), strict=True):
            n, whole = n.as_py(), []
            ids = np.frombuffer(raw.as_buffer(), f"<u{len(raw.as_buffer()) // n}").astype("<u4")
            for x in pieces.as_py():
                if whole and whole[-1]["sequence_id"] == x["sequence_id"] and whole[-1]["offset"] + whole[-1]["length"] == x["offset"]:
                    whole[-1]["length"] += x["length"]
                else:
                    whole.append(x)
            for x in whole:
                crc = zlib.crc32(ids[x["start"] : x["start"] + x["length"]])
                out.append((doc_id.as_py(), x["start"], x["length"], crc, n, source.as_py(), x["sequence_id"], x["offset"]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens in the corpus's own mixture of sources."""
    return pack(encode_documents(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json", tokenizer_dir)))
