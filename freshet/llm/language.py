"""Language identification by a bit-sliced Bloom filter of letter n-grams.

Every slot of the filter holds a bit for each language. The slots of an n-gram, combined by AND,
name all languages that use it at once. A text's n-grams are counted by language; what the filter
reports by chance is subtracted, and the language with the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.storage import table
from freshet.llm.text import LOWER, by_text, mix, slices

#: Different texts to learn from for each language, about; they are chosen by a hash over all texts.
TEXTS_PER_LANGUAGE = 2000

#: Slots of the filter. Two of them are set for an n-gram.
SLOTS = 1 << 20

#: A language has an n-gram if it uses it at least half as often as the language that uses it most.
LEAST_SHARE = 0.5

#: Bytes in lower case, with everything but letters (and what is beyond ASCII) as a space.
FOLDED = np.where(((LOWER >= 0x61) & (LOWER <= 0x7A)) | (LOWER >= 0x80), LOWER, 0x20).astype(np.uint8)


class LanguageFilter(NamedTuple):
    """`masks`: bits of 64 languages by row, by slot; `languages` begin with the most frequent."""

    languages: list[str]
    masks: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four folded bytes, and which of them count: those within a text that aren't all spaces."""
    wide = np.append(FOLDED[data], np.full(3, 0x20, np.uint8)).astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    valid = grams != 0x20202020
    for back in (1, 2, 3):
        at = offsets[1:] - back
        valid[at[at >= 0]] = False
    return grams, valid


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashed = mix(grams.astype(np.uint64))
    return (hashed & np.uint64(SLOTS - 1)).view(np.int64), (hashed >> np.uint64(40) & np.uint64(SLOTS - 1)).view(np.int64)


def learn(texts: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageFilter:
    """Build the filter from text and lang. Rows without a language teach nothing.

    A text that repeats counts twice, however many copies it has: enough for its n-grams to be held.
    """
    texts = texts.where("lang is not null").select("text", F.col("lang").cast("string"))
    copies = texts.groupBy("lang", F.xxhash64("text")).count()
    sizes = copies.groupBy("lang").agg(F.sum("count").alias("n"), F.count("*").alias("n_texts")).orderBy(F.desc("n"), "lang").collect()
    if not sizes:
        return LanguageFilter([], np.zeros((1, SLOTS), np.uint64))
    share = F.create_map(*(F.lit(x) for row in sizes for x in (row["lang"], most / row["n_texts"])))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    chosen = chosen.groupBy("lang", "text").agg(F.least(F.count("*"), F.lit(2)).cast("int").alias("times"))
    chosen = chosen.select("lang", F.explode(F.array_repeat("text", F.col("times"))).alias("text"))
    names = [row["lang"] for row in sizes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([names.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for row, data, offsets in slices(batch.column("text")):
                grams, valid = _grams(data, offsets)
                owner = np.repeat(langs[row : row + len(offsets) - 1], np.diff(offsets))
                keys, n = np.unique(grams[valid].astype(np.int64) | owner[valid] << 32, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(n)], ["lang", "gram", "n"])

    counts = chosen.mapInArrow(count, "lang long, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    held = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("n") > 1).where(F.col("rate") >= LEAST_SHARE * F.col("most"))
    found = held.select("lang", "gram").toArrow()
    masks = np.zeros((-(-len(names) // 64), SLOTS), np.uint64)
    langs = found["lang"].to_numpy()
    for slots in _slots(found["gram"].to_numpy()):
        np.bitwise_or.at(masks, (langs // 64, slots), np.uint64(1) << (langs % 64).astype(np.uint64))
    return LanguageFilter(names, masks)


def identify(column: pa.Array, known: LanguageFilter) -> tuple[list[str], list[float]]:
    """The language of each text and the winner's share of all corrected counts."""
    names, scores = [], []
    chance = [float(np.mean(known.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1))) ** 2 for i in range(len(known.languages))]
    for row, data, offsets in slices(column):
        grams, valid = _grams(data, offsets)
        grams = grams[valid]
        places = np.append(0, np.cumsum(valid))[offsets]
        n = np.diff(places)
        first, second = _slots(grams)
        masks = [mask[first] & mask[second] for mask in known.masks]
        hits = [by_text(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1), places) for i in range(len(known.languages))]
        counts = np.array([np.maximum(0, (h - n * p) / (1 - p)) for h, p in zip(hits, chance, strict=True)]).reshape(len(hits), len(n))
        letters = by_text((FOLDED[data] >= 0x61) & (FOLDED[data] <= 0x7A), offsets) > 0
        for k in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
            letters[k] = any(map(str.isalpha, column[row + int(k)].as_py() or ""))
        total = counts.sum(axis=0)
        for k in range(len(n)):
            if not letters[k] or not known.languages:
                names.append("und")
                scores.append(0.0)
            else:
                best = int(np.argmax(counts[:, k]))
                names.append(known.languages[best])
                scores.append(float(counts[best, k] / total[k]) if total[k] else 1 / len(known.languages))
    return names, scores


def with_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document.

    A null text, one without letters and any text where nothing was learned is `und` with score 0.
    Among languages with equal counts, the most frequent one of the training texts wins.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = identify(batch.column("text"), known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = with_languages(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
