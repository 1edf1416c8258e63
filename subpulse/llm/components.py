"""Connected components of a link table, by repeated star contractions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.session import checkpoint_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let every query run inside remove its shuffle files when it ends, instead of at some later garbage collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str = "part") -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, but in buckets of ``key``: later joins on it leave these rows where they are.

    Only a table can be bucketed, so one is entered in the catalog until its files are known.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entry = f"{name}_{uuid.uuid4().hex}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/{entry}"
    with shuffles_removed(spark):
        df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(entry)
    rows = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")
    return rows


def _unsettled(edges: DataFrame) -> int:
    """Nodes of ``edges`` (a > b) that have two smaller neighbours, or one on each side; without any, each b is the root of its a."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 0 and up + down > 1").count()


def connected(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (a, b: long): the smallest node it can reach.

    ``known`` is the result for earlier links; its components are joined by the new
    ones, so earlier links aren't followed again.

    Each pass ties every larger neighbour of a node to the node's smallest
    neighbour, then does the same for smaller ones. Only minima are grouped, so a
    node with many links costs no task more than its share. Passes grow with the
    logarithm of the longest path.
    """
    if known is not None:
        for end in ("a", "b"):
            links = links.join(known.select(F.col("node").alias(end), "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while _unsettled(edges):
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").filter("a <> b").distinct(), "links")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
    if known is None:
        return found
    moved = known.join(found.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left")
    return moved.select("node", F.coalesce("to", "root").alias("root")).union(found).distinct()
