"""Writers: Parquet tables, CSV extracts and the key-metrics JSON document."""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.sql import DataFrame, SparkSession

from subpulse.session import checkpoint_dir, scratch_path


# Most of a table's size is ids of random letters and digits, which this form packs to about half.
COMPRESSION = "zstd"


def output_folder(spark: SparkSession, output_dir: str | None, name: str, source: str | None = None) -> str:
    """Folder for a written result: under output_dir, else below the shared checkpoint folder.

    With ``source``, the data folder that the result is made from, the folder stays the
    same on every run, so a rerun replaces what the last one wrote.
    """
    if output_dir:
        return f"{output_dir.rstrip('/')}/{name}"
    if source:
        return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
    return scratch_path(spark, name)


def write_table(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write df as Parquet (replacing an earlier run's table) and read it back.

    Reading back cuts the lineage, so later steps start from the stored table.
    """
    path = output_folder(spark, output_dir, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


# A quote inside a value is doubled, so text with quotes, commas and line breaks reads back unchanged.
CSV_FORM = {"header": "true", "quote": '"', "escape": '"'}
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, in place of an earlier one.

    Dates are yyyy-MM-dd, timestamps UTC, booleans true or false, nulls empty. Files have a
    bounded number of rows, as a reader can't split one whose text holds line breaks.
    """
    (df.write.mode("overwrite").options(**CSV_FORM).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", CSV_ROWS_PER_FILE).option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``write_csv`` wrote, every column as text; empty text comes back as null."""
    return spark.read.options(**CSV_FORM).option("multiLine", True).option("emptyValue", None).csv(path)


def clean_number(v):
    """NaN/inf become null and floats are rounded to 6 places (JSON-safe)."""
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        return round(v, 6)
    if isinstance(v, dict):
        return {k: clean_number(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [clean_number(x) for x in v]
    return v


def write_metrics_json(spark: SparkSession, metrics: dict, path: str) -> None:
    """Write a small nested metrics document as one JSON record."""
    doc = json.dumps(clean_number(metrics), default=str)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(path)
