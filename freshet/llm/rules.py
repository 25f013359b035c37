"""Quality rules: which documents read like trusted text rather than like the raw corpus.

Both are multinomials over hashed runs of three bytes, which see letters, case, punctuation and
markup alike in any language. A document's score is the mean log-likelihood ratio of its runs;
short and repetitive documents fail beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.storage import hash_filter, table
from freshet.llm.text import NOT_SPACE, by_text, covered, mix, recurring, slices, span_hashes, text_of, whole_windows, window_hashes, words
from freshet.llm.vectors import lists

#: Buckets of hashed runs, and those that are summed up in one row.
BUCKETS, ROW = 1 << 16, 64

#: Least mean log-likelihood ratio of a document that is kept. Trusted text scores about 0.
LEAST_RATIO = -0.5

MIN_WORDS, REPEAT_WINDOW, MAX_REPEATED_PERCENT = 20, 8, 30

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, base_failed boolean, kept boolean"


def _runs(data: np.ndarray) -> np.ndarray:
    """The bucket of each run of three bytes, by its first byte."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def run_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of `docs`; the result has one size for any input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, _ in slices(batch.column("text")):
                if len(data) > 2:
                    total += np.bincount(_runs(data), minlength=BUCKETS)
        counts = total.reshape(-1, ROW)
        found = np.flatnonzero(counts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found), lists(counts[found])], ["row", "n"])

    sums = docs.select("text").mapInArrow(count, "row long, n array<long>").groupBy("row").agg(*(F.sum(F.get("n", F.lit(i))) for i in range(ROW)))
    out = np.zeros((BUCKETS // ROW, ROW))
    for row, *n in sums.collect():
        out[row] = n
    return out.ravel()


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket between `trusted` texts and all of `docs`; 0 without trusted texts."""
    target, raw = run_counts(trusted), run_counts(docs)
    if not target.sum():
        return np.zeros(BUCKETS, np.float32)
    # Half a count is added where the raw corpus has a bucket; others tell nothing.
    target, seen = target + 0.5 * (raw > 0), np.maximum(raw, 0.5)
    ratio = np.log(np.maximum(target, 0.5) / target.sum()) - np.log(seen / seen.sum())
    return np.where(raw > 0, ratio, 0).astype(np.float32)


def measure(column: pa.Array, ratios: np.ndarray, least_ratio: float) -> list[pa.Array]:
    """The columns of MEASURES for each text."""
    parts = []
    for _, data, offsets in slices(column):
        starts, ends, first = words(data, offsets, NOT_SPACE)
        hashes = span_hashes(data, starts, ends)
        n_words = np.diff(first)

        windows = whole_windows(first, REPEAT_WINDOW)
        keys = window_hashes(hashes, REPEAT_WINDOW)[windows] ^ mix(text_of(first, windows).astype(np.uint64))
        repeated = covered(windows[recurring(keys)], REPEAT_WINDOW, len(starts))

        lines, line_ends, _ = words(data, offsets, np.arange(256) != 0x0A)
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
        lines, line_ends = lines[filled], line_ends[filled]
        texts = np.searchsorted(offsets, lines, "right") - 1
        keys = span_hashes(data, lines, line_ends) ^ mix(texts.astype(np.uint64))
        duplicate = np.ones(len(lines), bool)
        duplicate[np.unique(keys, return_index=True)[1]] = False

        scores = np.zeros(len(data))
        if len(data) > 2:
            scores[:-2] = ratios[_runs(data)]
        for back in (1, 2):  # runs that reach into the next text
            at = offsets[1:] - back
            scores[at[at >= 0]] = 0
        sums = np.append(0, np.cumsum(scores))
        ratio = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets) - 2)

        n_repeated = by_text(repeated, first)
        failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
        parts.append([
            n_words,
            by_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
            by_text(SYMBOL[data], offsets),
            np.bincount(texts[duplicate], minlength=len(n_words)),
            n_repeated,
            ratio,
            failed,
            ~failed & (ratio >= least_ratio),
        ])
    return [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]


def judged(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """doc_id and MEASURES of every document. Null text counts as empty, which fails for want of words."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(x.split()[0] for x in MEASURES.split(", "))]
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *measure(batch.column("text"), ratios, least_ratio)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, f"doc_id long, {MEASURES}")


def passing(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The documents that pass, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(measure(batch.column("text"), ratios, least_ratio)[-1])

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and text of all documents labelled as good.

    A filter leaves out most others where they are read, so that their texts aren't moved.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long"))
    wanted = hash_filter(good.select(F.xxhash64("doc_id").alias("key")), "key")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "text"]).filter(pa.array(wanted.passes(batch.column("key").to_numpy())))

    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("key", F.xxhash64("doc_id"))
    return rows.mapInArrow(likely, "doc_id long, text string").join(good.hint("merge"), "doc_id", "left_semi")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with documents labelled as good for the trusted target."""
    docs = table(spark, root, "documents")
    return judged(docs, log_ratios(docs, trusted_documents(docs, table(spark, root, "labels"))))
