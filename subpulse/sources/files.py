"""Folders in any store that Spark can reach: look them up, and keep tables there for the length of a job."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from subpulse.session import scratch_path


def _locate(spark: SparkSession, path: str):
    """Hadoop's handle of a path and of the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in a local or remote store."""
    system, place = _locate(spark, path)
    return system.exists(place)


class TemporaryTables:
    """Tables that a job writes below the shared checkpoint folder and needs only while it runs.

    Writing a table cuts its lineage, so a lost executor costs one step, not all of
    them. ``with TemporaryTables(spark) as tables`` removes them all at the end;
    ``tables.drop(df)`` removes one earlier. Only folders made here are removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new folder and read it back."""
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(rows)] = rows, path
        return rows

    def drop(self, rows: DataFrame) -> None:
        """Remove a table that ``store`` returned."""
        _, path = self.made.pop(id(rows))
        system, place = _locate(self.spark, path)
        system.delete(place, True)

    def __enter__(self) -> TemporaryTables:
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        for rows, _ in list(self.made.values()):
            self.drop(rows)
