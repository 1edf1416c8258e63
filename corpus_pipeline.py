"""Prepare a text corpus for training: identify, deduplicate, decontaminate, mix and shard its documents.

``STAGES`` lists the steps. Each takes (spark, docs, folder), where ``folder`` also
holds the benchmark table, and returns the documents it keeps, with the same columns;
the last one adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subpulse.llm.components import stored
from subpulse.llm.decontaminate import drop_contaminated
from subpulse.llm.language_id import drop_unidentified
from subpulse.llm.near_duplicates import drop_near_duplicates
from subpulse.llm.shards import add_shard
from subpulse.llm.source_mix import mix_sources
from subpulse.llm.words import table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language."""
    return drop_unidentified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles, similarity of 0.8 or more."""
    return drop_near_duplicates(docs, n=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near 1:2:3, in turn."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document to one of eight shards of nearly equal bytes."""
    return add_shard(docs, shards=8)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written once and read by the next."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
