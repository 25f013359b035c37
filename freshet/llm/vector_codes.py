"""Compression of embeddings to one code for each part of the vector, with codebooks fitted to all vectors.

Vectors are kept in slabs. Within a slab, the rows of each part are sorted along a Hilbert curve and
cut into flat blocks, which carry their bounding box and their sums. In every round, the distances
of the codebook's entries from a box leave a short list of entries that can be nearest to anything in it.
A block with one entry left is assigned as a whole, by its sums; the others are compared entry by entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.storage import stored, table
from freshet.llm.vectors import integers, lists, squared_distances, whole_vectors
from freshet.operators.sizing import broadcast_if_small

#: Parts of a vector, entries of a part's codebook, rounds of fitting, and steps to the unit.
PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

#: Vectors in a slab at most, and in a block.
SLAB, BLOCK = 8192, 64

SLABS = "vec_id array<long>, label array<int>, place array<int>, component array<int>, low array<int>, high array<int>, total array<long>"
CODES = "vec_id long, code string, error long, label int"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of cells (one a row, `bits` bits a coordinate) on a Hilbert curve, in at most 64 bits."""
    axes = cells.astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        high, below = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in axes:
            flips = axis & high != 0
            swap = np.where(flips, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flips, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes)
    turn = np.zeros(len(cells), np.uint64)
    for bit in range(1, bits):
        turn ^= np.where(axes[-1] >> np.uint64(bit) & np.uint64(1) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    axes ^= turn
    keys = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | axis >> np.uint64(bit) & np.uint64(1)
    return keys


def _curve_order(rows: np.ndarray) -> np.ndarray:
    """The order of rows along a Hilbert curve through their bounding box."""
    rows = rows[:, :32]
    bits = min(16, 64 // rows.shape[1])
    low = rows.min(axis=0)
    cells = (rows - low) * ((1 << bits) - 1) // np.maximum(1, rows.max(axis=0) - low)
    return np.argsort(hilbert_keys(cells, bits), kind="stable")


def slabs(vectors: DataFrame, width: int) -> DataFrame:
    """SLABS: vectors as whole numbers, with the blocks of each part one part behind the other.

    `place` says which row of the slab each sorted one is; low, high and total belong to the blocks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SLABS.split(", ")]
        for batch in batches:
            for row in range(0, len(batch), SLAB):
                held = batch.slice(row, SLAB)
                parts = np.split(integers(held.column("embedding"), width, SCALE), PARTS, axis=1)
                orders = [_curve_order(x) for x in parts]
                parts = [x[order] for x, order in zip(parts, orders, strict=True)]
                starts = np.arange(0, len(held), BLOCK)
                blocks = [[f.reduceat(x, starts, axis=0).ravel() for x in parts] for f in (np.minimum, np.maximum, np.add)]
                columns = [orders, [x.ravel() for x in parts], *blocks]
                types = [pa.int32()] * 4 + [pa.int64()]
                columns = [pa.array([np.concatenate(x)], pa.list_(kind)) for x, kind in zip(columns, types, strict=True)]
                ids = [pa.array([held.column(x).to_pylist()], pa.list_(kind)) for x, kind in (("vec_id", pa.int64()), ("label", pa.int32()))]
                yield pa.RecordBatch.from_arrays([*ids, *columns], names)

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding").mapInArrow(pack, SLABS)


def _slabs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict[str, pa.Array], list[tuple[np.ndarray, ...]]]]:
    """Each slab's columns, and by part: place, rows, and the low and high corners and the sums of the blocks."""
    for batch in batches:
        for row in range(len(batch)):
            slab = {name: batch.column(name)[row].values for name in batch.schema.names}
            split = [np.split(slab[x].to_numpy(), PARTS) for x in ("place", "component", "low", "high", "total")]
            yield slab, [(place, *(x.astype(np.int64).reshape(-1, width // PARTS) for x in rest)) for place, *rest in zip(*split, strict=True)]


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries (columns) can be the nearest to something in each box (rows)."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1)[:, None]


def _sums(packed: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Of each entry in use: part, entry, n (how many vectors are nearest to it) and total, their sum."""
    size = codebooks.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for _, parts in _slabs(batches, size * PARTS):
            for part, (_, rows, low, high, total) in enumerate(parts):
                for block, chosen in enumerate(short_lists(low, high, codebooks[part])):
                    short = np.flatnonzero(chosen)
                    own = rows[block * BLOCK : (block + 1) * BLOCK]
                    if len(short) == 1:
                        counts[part, short[0]] += len(own)
                        totals[part, short[0]] += total[block]
                    else:
                        nearest = short[squared_distances(own, codebooks[part, short]).argmin(axis=1)]
                        np.add.at(counts[part], nearest, 1)
                        np.add.at(totals[part], nearest, own)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists(totals[part, entry])], ["part", "entry", "n", "total"])

    found = packed.mapInArrow(add, "part long, entry long, n long, total array<long>")
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(size))).alias("total"))


def fitted_codebooks(vectors: DataFrame, packed: DataFrame, width: int) -> np.ndarray:
    """The entries by part, entry and component, after ROUNDS rounds over all vectors.

    They start as the parts of the vectors with the smallest ids. An entry becomes the floor of the
    mean of the parts nearest to it, ties going to the earlier entry; one without any stays.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").toArrow()["embedding"].combine_chunks()
    codebooks = np.stack(np.split(integers(first, width, SCALE), PARTS, axis=1))
    for _ in range(ROUNDS):
        for row in _sums(packed, codebooks).collect():
            codebooks[row["part"], row["entry"]] = np.array(row["total"]) // row["n"]
    return codebooks


def _codes(packed: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """CODES: the nearest entries of every vector, and its squared distance from them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab, parts in _slabs(batches, codebooks.shape[2] * PARTS):
            codes, errors = np.zeros((len(slab["vec_id"]), PARTS), np.uint8), np.zeros(len(slab["vec_id"]), np.int64)
            for part, (place, rows, low, high, _) in enumerate(parts):
                for block, chosen in enumerate(short_lists(low, high, codebooks[part])):
                    short, own = np.flatnonzero(chosen), slice(block * BLOCK, (block + 1) * BLOCK)
                    distances = squared_distances(rows[own], codebooks[part, short])
                    codes[place[own], part] = short[distances.argmin(axis=1)]
                    errors[place[own]] += distances.min(axis=1)
            text = pa.array([x.tobytes().hex() for x in codes])
            yield pa.RecordBatch.from_arrays([slab["vec_id"], text, pa.array(errors), slab["label"]], [x.split()[0] for x in CODES.split(", ")])

    return packed.mapInArrow(assign, CODES)


def compressed(embeddings: DataFrame) -> DataFrame:
    """Per vector: vec_id, code, error, label_error and codebooks_sha256.

    code has the nearest entry of each part in two hex digits; error is the squared distance from
    them, in steps of 1 / SCALE; label_error is its sum over all vectors of the same label, where null
    is one label. The digest covers all entries' components, joined by commas. Rows whose embedding
    is null or holds null or non-finite components are left out, repeated rows count as often as they
    occur, and shorter vectors end in zeros.
    """
    vectors, width = whole_vectors(embeddings, PARTS)
    packed = stored(slabs(vectors, width), "vector-slabs")
    codebooks = fitted_codebooks(vectors, packed, width)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    codes = stored(_codes(packed, codebooks), "vector-codes")
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    found = codes.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The codes of all embeddings."""
    return compressed(table(spark, root, "embeddings"))
