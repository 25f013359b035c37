"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet and read again, so
that a failed stage can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import decontamination, packing, rules, secrets, similar
from freshet.llm.storage import stored, table
from freshet.llm.tokens import vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that read like trusted text and are neither short nor repetitive."""
    trusted = rules.trusted_documents(docs, table(spark, root, "labels"))
    return rules.passing(docs, rules.log_ratios(docs, trusted))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, which share 80% of their runs of five words: the one with the smallest id."""
    return similar.first_of_groups(docs, percent=80, size=5)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.uncontaminated(docs, table(spark, root, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens."""
    return packing.pack(packing.encode_documents(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secret scan", secret_scan),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; the result of the last is returned."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
