"""Streaming per-feature monthly usage totals that stay current as records arrive.

The source is the usage table read as a file stream in file order. No watermark is
set, so no record is ever too late, and nothing is kept in executor memory: records
already counted are a table partitioned by batch and usage month.

Each micro-batch is compared with the stored records of the months it touches. What
is new is stored, and its totals per (feature, month) are written next to it. Both go
to folders named after the batch, so a batch that is replayed after a failure or
restart replaces its own output. ``read_totals`` adds the batches up.

The totals also keep the latest usage date of their records. So each batch knows the
latest date that earlier ones have seen, across restarts too, and counts the records
that arrive more than LATE_DAYS behind it. Being late changes nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subpulse import config
from subpulse.session import scratch_path
from subpulse.sources.tables import SCHEMAS, canonical, read_raw

KEYS = ["feature_name", "month"]
LATE_DAYS = 90
TOTALS_DDL = ("feature_name string, month date, usage_events long, total_usage_count long, total_errors long, late_events long, "
              "latest_date date, batch_id long")
RAW_COLUMNS = [f.name for f in SCHEMAS["feature_usage"].fields]
SCHEMA_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["feature_usage"].fields)


def usage_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Usage records as a stream.  source is a folder of Parquet files or one Parquet file."""
    reader = spark.readStream.schema(SCHEMAS["feature_usage"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _new_records(batch: DataFrame, batch_id: int, output: str) -> DataFrame:
    """Distinct records of a batch that no other batch has stored."""
    month = F.coalesce(F.date_format("usage_date", "yyyy-MM"), F.lit("none"))
    records = batch.select(*RAW_COLUMNS, month.alias("usage_month"))
    months = [r[0] for r in records.select("usage_month").distinct().collect()]
    stored = batch.sparkSession.read.schema(f"{SCHEMA_DDL}, batch_id long, usage_month string").parquet(f"{output}/records")
    counted = stored.filter(F.col("usage_month").isin(months) & (F.col("batch_id") != batch_id))
    return records.subtract(counted.select(*records.columns))


def _latest_date(spark: SparkSession, batch_id: int, output: str) -> Column:
    """The latest usage date of all batches before this one; null before the first."""
    seen = spark.read.schema(TOTALS_DDL).parquet(f"{output}/updates").filter(F.col("batch_id") < batch_id)
    return F.lit(seen.agg(F.max("latest_date")).first()[0]).cast("date")


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output}/records/batch_id={batch_id}"
        _new_records(batch, batch_id, output).write.mode("overwrite").partitionBy("usage_month").parquet(folder)
        new = batch.sparkSession.read.schema(f"{SCHEMA_DDL}, usage_month string").parquet(folder)
        late = F.date_add("usage_date", LATE_DAYS) < _latest_date(batch.sparkSession, batch_id, output)
        totals = new.groupBy(canonical(F.col("feature_name"), config.FEATURES).alias("feature_name"),
                             F.trunc("usage_date", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("usage_events"), F.sum("usage_count").alias("total_usage_count"), F.sum("error_count").alias("total_errors"),
            F.count_if(late).alias("late_events"), F.max("usage_date").alias("latest_date"))
        totals.write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")
    return write


def start(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume from checkpoint) the streaming job that keeps the totals under output."""
    # Empty batches, so that the first real one finds folders to read.
    spark.createDataFrame([], SCHEMA_DDL).write.mode("overwrite").parquet(f"{output}/records/batch_id=-1/usage_month=none")
    spark.createDataFrame([], TOTALS_DDL).drop("batch_id").write.mode("overwrite").parquet(f"{output}/updates/batch_id=-1")
    writer = (usage_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(_batch_writer(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, output: str, late: bool = False) -> DataFrame:
    """Current totals: the sum over all batches for each (feature, month); with ``late``, also the number of late records."""
    sums = ["usage_events", "total_usage_count", "total_errors", *(["late_events"] if late else [])]
    return spark.read.schema(TOTALS_DDL).parquet(f"{output}/updates").groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in sums])


def _stream_all(spark: SparkSession, data_dir: str, output: str | None, name: str) -> str:
    """Run the streaming job over a data folder's usage table to completion; returns the output folder."""
    output = output or scratch_path(spark, name)
    start(spark, f"{data_dir.rstrip('/')}/feature_usage.parquet", output, f"{output}/_checkpoint").awaitTermination()
    return output


def usage_monthly_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the streaming job over a data folder's usage table to completion and return the totals."""
    return read_totals(spark, _stream_all(spark, data_dir, output, "usage_monthly_stream"))


def compare_with_batch(totals: DataFrame, usage: DataFrame) -> DataFrame:
    """Streamed totals beside those of the whole usage table, one row per feature and month that either has."""
    measures = {"usage_events": "events", "total_usage_count": "usage_count", "total_errors": "errors"}
    records = usage.distinct().select(canonical(F.col("feature_name"), config.FEATURES).alias("feature_name"),
                                      F.trunc("usage_date", "month").alias("month"), "usage_count", "error_count")
    batch = records.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("batch_events"), F.sum("usage_count").alias("batch_usage_count"),
                                       F.sum("error_count").alias("batch_errors"))
    stacked = totals.select(*KEYS, "late_events", *[F.col(c).alias(f"stream_{n}") for c, n in measures.items()]).unionByName(
        batch, allowMissingColumns=True)
    sides = [f"{side}_{n}" for side in ("stream", "batch") for n in measures.values()]
    both = stacked.groupBy(*KEYS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*sides, "late_events"]])
    equal = [F.col(f"stream_{n}") == F.col(f"batch_{n}") for n in measures.values()]
    return both.withColumn("matches", equal[0] & equal[1] & equal[2])


def usage_monthly_stream_late_data(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Check that streamed monthly totals equal those of the whole table, however late records came, and count the late ones."""
    totals = read_totals(spark, _stream_all(spark, data_dir, output, "usage_stream_late_data"), late=True)
    return compare_with_batch(totals, read_raw(spark, data_dir, "feature_usage"))
