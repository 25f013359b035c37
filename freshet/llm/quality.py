"""A quality classifier on statistics of documents.

Random Fourier features turn a Gaussian kernel over the statistics into a linear model. Each
partition sums its part of the normal equations, whose size doesn't depend on the number of
documents; ridge regression solves them, and isotonic regression turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.storage import stored, table
from freshet.llm.text import LOWER, NOT_SPACE, by_text, mix, recurring, slices, span_hashes, text_of, whole_windows, window_hashes, words

#: Labelled documents to fit on at most; they are chosen by a hash over all labels.
LABELLED_DOCUMENTS = 20_000

#: Random features, the kernel's width in standard deviations, and the ridge penalty by document.
FEATURES, WIDTH, PENALTY = 256, 4.0, 1e-4

#: Score from which a document is predicted to be good.
LEAST_GOOD = 0.7

_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))
_POINT = np.isin(np.arange(256), list(b".,;:!?'\"()"))
_BEYOND = np.arange(256) >= 0x80
_SYMBOL = (np.arange(256) > 0x20) & ~_UPPER & ~_DIGIT & ~_POINT & ~_BEYOND & ~((LOWER >= 0x61) & (LOWER <= 0x7A))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text: sizes, kinds of characters, and repetition."""
    rows = []
    for _, data, offsets in slices(column):
        starts, ends, first = words(data, offsets, NOT_SPACE)
        hashes = span_hashes(data, starts, ends)
        size, n_words = np.maximum(1, np.diff(offsets)), np.diff(first)
        some = np.maximum(1, n_words)

        def distinct(keys: np.ndarray, texts: np.ndarray, n: int = len(n_words)) -> np.ndarray:
            found = np.unique(keys ^ mix(texts.astype(np.uint64)), return_index=True)[1]
            return np.bincount(texts[found], minlength=n)

        every = np.arange(len(starts))
        pairs = whole_windows(first, 5)
        keys = window_hashes(hashes, 5)[pairs] ^ mix(text_of(first, pairs).astype(np.uint64))
        lines, line_ends, _ = words(data, offsets, np.arange(256) != 0x0A)
        line_texts = np.searchsorted(offsets, lines, "right") - 1
        n_lines = np.maximum(1, np.bincount(line_texts, minlength=len(n_words)))
        lengths = (ends - starts).astype(np.int64)
        rows.append(np.column_stack([
            np.log1p(n_words),
            by_text(lengths, first) / some,
            np.sqrt(by_text(lengths**2, first) / some),
            *(by_text(kind[data], offsets) / size for kind in (_UPPER, _DIGIT, _POINT, _SYMBOL)),
            distinct(hashes, text_of(first, every)) / np.sqrt(some),
            np.bincount(text_of(first, pairs[recurring(keys)]), minlength=len(n_words)) / some,
            1 - distinct(span_hashes(data, lines, line_ends), line_texts) / n_lines,
            np.log1p(n_words / n_lines),
            by_text(lengths == 1, first) / some,
        ]))
    return np.concatenate(rows) if rows else np.empty((0, 12))


class QualityModel(NamedTuple):
    """Scaling of the statistics, random features, their weights, and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.deviation, -8, 8)
        return np.column_stack([np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES), np.ones(len(rows))])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, *self.curve)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve from scores to the share of good documents, by pooling adjacent violators."""
    blocks: list[list[float]] = []  # sum of scores, sum of labels, size
    for score, label in sorted(zip(scores.tolist(), labels.tolist(), strict=True)):
        blocks.append([score, label, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    # Half a document of each kind keeps small blocks away from certainty.
    return sums[:, 0] / sums[:, 2], np.maximum.accumulate((sums[:, 1] + 0.5) / (sums[:, 2] + 1))


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on text and label (0 or 1); a fifth of the rows is kept for the calibration.

    Without labels, every document scores 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column("label"), batch.column("fold")], ["row", "label", "fold"])

    fold = F.pmod(F.xxhash64("text"), F.lit(5)).cast("int").alias("fold")
    rows = stored(labelled.select("text", F.col("label").cast("double"), fold).mapInArrow(measure, "row array<double>, label double, fold int"), "quality-statistics")
    width = 12
    moments = rows.select(*(f(F.col("row")[i]) for i in range(width) for f in (F.avg, F.stddev_pop))).first()
    random = np.random.default_rng(seed)
    mean, deviation = np.array(moments[::2], float), np.array(moments[1::2], float)
    model = QualityModel(np.nan_to_num(mean), np.where(np.nan_to_num(deviation) > 1e-9, deviation, 1.0), random.normal(size=(width, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 3))
        for batch in batches:
            if batch.num_rows:
                z, y = model.features(np.array(batch.column("row").to_pylist())), batch.column("label").to_numpy()
                total += z.T @ np.column_stack([z, y, np.ones(len(y))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = rows.where("fold > 0").mapInArrow(normal_equations, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((FEATURES + 1, FEATURES + 3))
    total.ravel()[sums["place"].to_numpy()] = sums["value"].to_numpy()
    n = total[-1, -1]
    if not n:
        return model
    ridge = n * PENALTY * np.diag(np.append(np.ones(FEATURES), 0))
    model = model._replace(weights=np.linalg.lstsq(total[:, :-2] + ridge, total[:, -2], rcond=None)[0])
    kept = rows.where("fold = 0").select("row", "label").toArrow()
    if not len(kept):
        return model._replace(curve=(np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    return model._replace(curve=isotonic(model.features(np.array(kept["row"].to_pylist())) @ model.weights, kept["label"].to_numpy()))


def scored(docs: DataFrame, model: QualityModel, least: float = LEAST_GOOD) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from `least` on). Null text is scored as empty."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= least).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from labels of three quarters of them; the rest is held out."""
    docs, held_out = table(spark, root, "documents"), F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = table(spark, root, "labels").where("doc_id is not null and quality in (0, 1)").where(~held_out)
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED_DOCUMENTS)
    found = scored(docs, fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
