"""Token files: a corpus as token ids in document order, stored as one wavelet matrix per shard.

Every row of the Parquet files is a shard of whole documents. It can be read on its own, and
answers which token stands at a position, how often a token occurs and where, without being
decoded (`freshet.llm.wavelet`).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.storage import new_path, table
from freshet.llm.tokens import encoded, encoder, vocabulary
from freshet.llm.wavelet import WaveletMatrix

#: Tokens after which a shard is closed; documents are never cut.
SHARD_TOKENS = 1 << 18

SHARD = "part int, shard int, n_tokens long, bits int, doc_ids array<long>, doc_tokens array<long>, planes binary, ranks binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode `docs` (doc_id, text) and write the shards, in ascending order of doc_id, to `path`.

    Null text counts as empty; `end_id` closes every document. Documents with a null id come
    first; rows that share an id follow each other by text. Parts hold ranges of doc_id in the
    order of their number, and a part's shards are in order as well.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        names = [x.split()[0] for x in SHARD.split(", ")]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        doc_ids, sizes, ids = [], [], []

        def closed() -> pa.RecordBatch:
            values, bits = np.concatenate(ids), max(1, (encoder(tokenizer).tokenizer.get_vocab_size() - 1).bit_length())
            matrix = WaveletMatrix.of(values, bits)
            row = [part, shard, len(values), bits, doc_ids, np.concatenate(sizes).tolist(), matrix.planes.tobytes(), matrix.ranks.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            keys = batch.column("doc_id")
            for row, values, places in encoded(batch.column("text"), tokenizer, end_id):
                doc_ids += keys[row : row + len(places) - 1].to_pylist()
                sizes.append(np.diff(places))
                ids.append(values)
                if sum(map(len, ids)) >= SHARD_TOKENS:
                    yield closed()
                    shard, doc_ids, sizes, ids = shard + 1, [], [], []
        if doc_ids:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(SHARD).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                raw = WaveletMatrix(shard["n_tokens"], shard["bits"], shard["planes"], shard["ranks"]).all().astype("<u4").tobytes()
                ends = np.cumsum(shard["doc_tokens"])
                starts = ends - shard["doc_tokens"]
                crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["part"]] * n, pa.int32()), pa.array([shard["shard"]] * n, pa.int32()), pa.array(shard["doc_ids"], pa.int64()), pa.array(starts), pa.array(shard["doc_tokens"], pa.int64()), pa.array(crcs, pa.int64())],
                    ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # The parts are as many as the tasks that wrote them; only their totals meet in one task.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    parts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before_part"))
    within = Window.partitionBy("part").orderBy("shard")
    shards = files.select("part", "shard", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("before_shard")).join(parts, "part")
    found = files.mapInArrow(documents, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(shards, ["part", "shard"]).select(
        "doc_id", (F.col("before_part") + F.col("before_shard") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and list the documents as read back from them."""
    path = new_path(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, vocabulary("word_bpe_49k.json", tokenizer_dir))
    return read_token_files(spark, path)
