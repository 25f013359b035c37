"""Removal of passages that repeat anywhere in the corpus, word for word.

A window of words is a repeat when the same words also start at an earlier place. Equal windows
have the same minimiser (the smallest hash among their short word runs), so the minimiser names
the bucket in which they meet. Consecutive windows that share it travel as one packed string, a
super-k-mer, instead of one by one. Two steps keep the traffic small and popular passages from
piling up, without losing a window: each group of texts sends only its first copy of a window, and
only if its minimiser occurs in several groups or has a window that repeats within one. Windows of a
frequent minimiser, such as those around a common line, meet by their own hashes instead, so that
no bucket grows with the number of different surroundings.

What a text sends doesn't depend on the size of the corpus: the filter of minimisers grows with the
number that it holds, up to a limit beyond which runs travel that have no partner, at about three
times the size of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.storage import HashFilter, hash_filter, stored, table
from freshet.llm.text import NOT_SPACE, by_text, covered, joined, mix, recurring, slices, span_hashes, strings, text_of, whole_windows, window_hashes, words

#: Words in a window, and in the runs that minimisers are chosen from.
WINDOW_WORDS, RUN_WORDS = 20, 6

#: Bytes of text within which copies are found before anything is sent, and bytes packed or judged at once.
GROUP_BYTES, PACK_BYTES = 1 << 23, 1 << 20

#: Windows of a minimiser from which each gets a bucket of its own, at least; there are never more such minimisers than MOST_FREQUENT.
BUCKET_WINDOWS, MOST_FREQUENT = 1 << 14, 1 << 20

#: Stands for a missing doc_id, which counts as the smallest.
NO_ID = -(1 << 63)

RUNS = "bucket long, minimiser long, doc_id long, text_key long, start long, n_windows long, packed string"


def later_copies(keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows equal one with a smaller doc_id, or with the same and a smaller start."""
    out = np.zeros(len(keys), bool)
    at = recurring(keys)
    if len(at):
        at = at[np.lexsort((starts[at], doc_ids[at], keys[at]))]
        new = np.append(True, keys[at[1:]] != keys[at[:-1]])
        first = at[np.flatnonzero(new)][np.cumsum(new) - 1]
        out[at] = (doc_ids[at] != doc_ids[first]) | (starts[at] != starts[first])
    return out


def _minimisers(hashes: np.ndarray, window: int, run: int) -> np.ndarray:
    """The smallest hash of the word runs in each window, by its first word."""
    least, width, wanted = window_hashes(hashes, run), 1, window - run + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _grouped(batch: pa.RecordBatch, window: int, run: int):
    """By group of texts: row, bytes, words, each window's first word, start in its text, text, hash and minimiser, and later copies."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for row, data, offsets in slices(batch.column("text"), GROUP_BYTES):
        starts, ends, first = words(data, offsets, NOT_SPACE)
        if len(starts) < window:
            continue
        hashes = span_hashes(data, starts, ends)
        at = whole_windows(first, window)
        texts = text_of(first, at)
        begin = at - first[texts]
        keys = window_hashes(hashes, window)[at]
        copies = later_copies(keys, ids[row + texts], begin)
        yield row, data, starts, ends, at, begin, texts, keys, _minimisers(hashes, window, run)[at], copies


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs over which all keys stay the same."""
    n = len(keys[0])
    change = np.zeros(n, bool)
    change[:1] = True
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    firsts = np.flatnonzero(change)
    return firsts, np.diff(np.append(firsts, n))


class SharedMinimisers(NamedTuple):
    """A filter of the minimisers whose windows may repeat, and the frequent ones in order."""

    filter: HashFilter
    frequent: np.ndarray

    def is_frequent(self, minimisers: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.zeros(len(minimisers), bool)
        return self.frequent[np.minimum(np.searchsorted(self.frequent, minimisers), len(self.frequent) - 1)] == minimisers


def shared_minimisers(docs: DataFrame, window: int, run: int) -> SharedMinimisers:
    """The minimisers that occur in several groups of texts or have a window that repeats within one.

    They therefore hold as well when the texts are grouped in another way later on.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, minimisers, copies in _grouped(batch, window, run):
                own, windows = np.unique(minimisers[~copies], return_counts=True)
                groups = 1 + np.isin(own, minimisers[copies])
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(groups.astype(np.int32)), pa.array(windows.astype(np.int32))], ["minimiser", "n", "windows"])

    shared = docs.mapInArrow(found, "minimiser long, n int, windows int").groupBy("minimiser").agg(F.sum("n").alias("n"), F.sum("windows").alias("windows"))
    shared = stored(shared.where("n > 1").select("minimiser", "windows"), "shared-minimisers")
    windows = shared.agg(F.sum("windows")).first()[0] or 0
    frequent = shared.where(F.col("windows") > max(BUCKET_WINDOWS, windows // MOST_FREQUENT)).select("minimiser").toArrow()["minimiser"].to_numpy()
    return SharedMinimisers(hash_filter(shared, "minimiser"), np.sort(frequent.view(np.uint64)))


def super_kmers(docs: DataFrame, shared: SharedMinimisers, window: int, run: int) -> DataFrame:
    """RUNS: packed runs of windows for their buckets and, without a string, runs already known to be later copies.

    A window of a frequent minimiser travels as its hash, which is its bucket, and its minimiser; its n_windows is 0.
    """
    names = [x.split()[0] for x in RUNS.split(", ")]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc_id", "text_key"))
            for row, data, starts, ends, at, begin, texts, keys, minimisers, copies in _grouped(batch, window, run):
                frequent = shared.is_frequent(minimisers)
                chosen = np.flatnonzero(copies | shared.filter.passes(minimisers))
                kind = np.where(copies, np.uint64(0), np.where(frequent, keys, minimisers))[chosen]
                firsts, sizes = _runs(kind, chosen - np.arange(len(chosen)), texts[chosen])
                lead = chosen[firsts]
                known, alone = copies[lead], frequent[lead] & ~copies[lead]
                rows = row + texts[lead]
                bucket = np.where(known, mix(rows.astype(np.uint64)), kind[firsts]).view(np.int64)
                n_words = np.where(known | alone, 0, sizes + window - 1)
                columns = [bucket, np.where(alone, minimisers[lead], 0).astype(np.uint64).view(np.int64), ids[rows], text_keys[rows], begin[lead], np.where(alone, 0, sizes)]
                # The words of the runs that travel, one run behind the other, some of them at a time.
                n_bytes = np.where(n_words > 0, ends[at[lead] + np.maximum(1, n_words) - 1] - starts[at[lead]], 0)
                parts = np.cumsum(n_bytes) // PACK_BYTES
                for part in np.split(np.arange(len(lead)), np.flatnonzero(np.diff(parts)) + 1):
                    offsets = np.append(0, np.cumsum(n_words[part]))
                    which = np.arange(offsets[-1]) + np.repeat(at[lead[part]] - offsets[:-1], n_words[part])
                    text, places = joined(data, starts[which], ends[which])
                    yield pa.RecordBatch.from_arrays([*(pa.array(x[part]) for x in columns), strings(text, places[offsets])], names)

    return docs.mapInArrow(send, RUNS)


def repeated_runs(sent: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also start earlier: doc_id, text_key, start, n_windows."""

    def judge(held: pa.Table) -> pa.RecordBatch:
        buckets, minimisers, ids, keys, begin, sizes = (held[x].to_numpy() for x in ("bucket", "minimiser", "doc_id", "text_key", "start", "n_windows"))
        _, data, offsets = next(slices(held["packed"], 1 << 62))
        starts, ends, first = words(data, offsets, NOT_SPACE)
        known, alone = np.flatnonzero((np.diff(first) == 0) & (sizes > 0)), np.flatnonzero(sizes == 0)
        at = whole_windows(first, window)
        rows = text_of(first, at)
        place = np.append(begin[rows] + at - first[rows], begin[alone])
        # Windows that travel alone are the same if both their hashes and their minimisers are.
        hashes = np.append(window_hashes(span_hashes(data, starts, ends), window)[at], buckets[alone].view(np.uint64) ^ mix(minimisers[alone].view(np.uint64)))
        rows = np.append(rows, alone)
        copies = np.flatnonzero(later_copies(hashes, ids[rows], place))
        firsts, n = _runs(rows[copies], place[copies] - np.arange(len(copies)))
        rows, start, n = np.append(known, rows[copies[firsts]]), np.append(begin[known], place[copies[firsts]]), np.append(sizes[known], n)
        return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(keys[rows]), pa.array(start), pa.array(n)], ["doc_id", "text_key", "start", "n_windows"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets come one after the other; those that are whole are judged when enough has gathered."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            if sum(x.nbytes for x in held) >= PACK_BYTES and buckets[-1] != held[0].column("bucket")[0].as_py():
                cut = int(np.searchsorted(buckets, buckets[-1]))
                if cut or held[-1].column("bucket")[-1].as_py() != buckets[0]:
                    yield judge(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held, batch = [], batch.slice(cut)
            held.append(batch)
        if sum(map(len, held)):
            yield judge(pa.Table.from_batches(held))

    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "doc_id long, text_key long, start long, n_windows long")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and kept, the text left, joined by spaces.

    Removed is each word covered by a window that also starts in a document with a smaller doc_id,
    or earlier in the same one; windows are judged on the texts as given. Null texts have no words,
    a null doc_id counts as the smallest, and rows that repeat both id and text are one document:
    neither is earlier than the other.
    Windows are compared by 64-bit hashes of their words, and only with others of the same minimiser.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    sent = super_kmers(keyed, shared_minimisers(keyed, window, run), window, run)
    runs = repeated_runs(sent, window).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n_windows")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                starts, ends, first = words(data, offsets, NOT_SPACE)
                part = batch.slice(row, len(offsets) - 1)
                texts, spans = pc.list_parent_indices(part.column("runs")).to_numpy(), part.column("runs").flatten()
                begin, size = spans.field("start").to_numpy() + first[texts], spans.field("n_windows").to_numpy() + window - 1
                gone = covered(begin, size, len(starts))
                text, places = joined(data, starts[~gone], ends[~gone])
                kept = np.append(0, np.cumsum(~gone))[first]
                raw, edges = text.tobytes(), places[kept]
                texts = [raw[a : max(a, b - 1)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
                digests = [hashlib.sha256(x).hexdigest() for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.array(by_text(gone, first)), pa.array(digests), pa.array([x.decode() for x in texts])],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
                )

    return keyed.join(runs, ["doc_id", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    ).withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents after the removal of passages of 20 or more words seen before."""
    return without_repeats(table(spark, root, "documents")).drop("kept")
