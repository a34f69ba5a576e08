"""Clean a corpus of documents for training, stage by stage, and encode what is left.

Every stage reads what the one before it wrote and returns documents with the same columns; the last one
returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.llm import bpe, decontaminate, lines, simhash, toxicity
from carelens.llm.frames import stored
from carelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without those that the toxicity model rejects."""
    return toxicity.remove_toxic(docs, read_table(spark, source, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without passages that another document holds too."""
    return lines.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are within three bits."""
    return simhash.keep_representatives(docs, shingle=3, radius=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without those that hold benchmark passages in at least a twentieth of their words."""
    return decontaminate.remove_benchmark(docs, read_table(spark, source, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token count, token ids and decoded text of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result before the next stage reads it."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), f"pipeline-{name}")
    return docs
