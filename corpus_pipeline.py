"""Cleaning a corpus and packing it for training, stage by stage.

Each stage gets all documents that the one before kept.  All but the last
return documents with their usual columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.decontamination import find_leaks
from playledger.llm.near_duplicates import near_duplicates
from playledger.llm.packing import packed_documents
from playledger.llm.repeated_lines import remove_repeated_lines
from playledger.llm.tables import keep, read_table
from playledger.llm.toxicity import toxic_passages

TOXIC_SCORE = 0.7


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents with these ids; the ids are written first, so Spark knows their size when it plans the join."""
    return docs.join(keep(ids.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    return _without(docs, toxic_passages(docs, labels).filter(F.col("score") >= TOXIC_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cleaned = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, near_duplicates(docs).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_documents(spark, folder, docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage in turn over the documents of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
