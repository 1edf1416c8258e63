"""Raw table schemas, readers and the normalisation every analysis shares.

A data folder holds one file set per table (``<dir>/<table>.parquet`` or
``<dir>/<table>.csv``).  Raw tables are read with their declared schema; the
normalised view trims every string and maps coded text columns to their
canonical spelling ignoring case, keeping unknown values (trimmed).  No row
is ever dropped by normalisation.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse import config
from subpulse.sources.files import exists
from subpulse.sources.sinks import write_table

S, D, I, B, TS = T.StringType(), T.DateType(), T.IntegerType(), T.BooleanType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "accounts": T.StructType([
        T.StructField("account_id", S), T.StructField("account_name", S),
        T.StructField("industry", S), T.StructField("country", S),
        T.StructField("signup_date", D), T.StructField("referral_source", S),
        T.StructField("plan_tier", S), T.StructField("seats", I),
        T.StructField("is_trial", B), T.StructField("churn_flag", B),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", S), T.StructField("account_id", S),
        T.StructField("start_date", D), T.StructField("end_date", D),
        T.StructField("plan_tier", S), T.StructField("seats", I),
        T.StructField("mrr_amount", I), T.StructField("arr_amount", I),
        T.StructField("is_trial", B), T.StructField("upgrade_flag", B),
        T.StructField("downgrade_flag", B), T.StructField("churn_flag", B),
        T.StructField("billing_frequency", S), T.StructField("auto_renew_flag", B),
    ]),
    "feature_usage": T.StructType([
        T.StructField("usage_id", S), T.StructField("subscription_id", S),
        T.StructField("usage_date", D), T.StructField("feature_name", S),
        T.StructField("usage_count", I), T.StructField("usage_duration_secs", I),
        T.StructField("error_count", I), T.StructField("is_beta_feature", B),
    ]),
    "support_tickets": T.StructType([
        T.StructField("ticket_id", S), T.StructField("account_id", S),
        T.StructField("submitted_at", TS), T.StructField("closed_at", TS),
        T.StructField("resolution_time_hours", T.DecimalType(8, 2)),
        T.StructField("priority", S), T.StructField("first_response_time_minutes", I),
        T.StructField("satisfaction_score", I), T.StructField("escalation_flag", B),
    ]),
    "churn_events": T.StructType([
        T.StructField("churn_event_id", S), T.StructField("account_id", S),
        T.StructField("churn_date", D), T.StructField("reason_code", S),
        T.StructField("refund_amount_usd", T.DecimalType(10, 2)),
        T.StructField("preceding_upgrade_flag", B), T.StructField("preceding_downgrade_flag", B),
        T.StructField("is_reactivation", B), T.StructField("feedback_text", S),
    ]),
}

PRIMARY_KEYS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "support_tickets": "ticket_id",
    "churn_events": "churn_event_id",
}

# Coded text columns and their canonical values, per table.
CANONICAL = {
    "accounts": {
        "industry": config.INDUSTRIES, "country": config.COUNTRIES,
        "referral_source": config.REFERRAL_SOURCES, "plan_tier": config.PLAN_TIERS,
    },
    "subscriptions": {"plan_tier": config.PLAN_TIERS, "billing_frequency": config.BILLING_FREQUENCIES},
    "feature_usage": {"feature_name": config.FEATURES},
    "support_tickets": {"priority": config.PRIORITIES},
    "churn_events": {"reason_code": config.REASON_CODES},
}

TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Prefix of the hidden column that keeps a CSV cell's text when it fails to parse.
RAW_TEXT_PREFIX = "__raw_"


def temporal_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, TEMPORAL_TYPES)]


def _table_path(spark: SparkSession, base: str, table: str) -> tuple[str, str]:
    base = base.rstrip("/")
    for fmt in ("parquet", "csv"):
        path = f"{base}/{table}.{fmt}"
        if exists(spark, path):
            return path, fmt
    return f"{base}/{table}.parquet", "parquet"


def read_raw(spark: SparkSession, base: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet columns are cast to the declared types.  CSV is read as text and
    parsed with ``try_cast`` so an unparseable value becomes null; for date
    and timestamp columns the original text is kept in a hidden
    ``__raw_<column>`` column so the audit can count parse failures.
    """
    schema = SCHEMAS[table]
    path, found = _table_path(spark, base, table)
    fmt = fmt or found
    if fmt == "csv":
        text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(
            T.StructType([T.StructField(f.name, S) for f in schema.fields])).csv(path)
        cols = []
        for f in schema.fields:
            raw = F.trim(F.col(f.name))
            if isinstance(f.dataType, T.StringType):
                cols.append(F.col(f.name))
            elif isinstance(f.dataType, T.BooleanType):
                cols.append(F.lower(raw).try_cast("boolean").alias(f.name))
            else:
                cols.append(raw.try_cast(f.dataType).alias(f.name))
        keep = [F.when(F.trim(F.col(c)) != "", F.col(c)).alias(RAW_TEXT_PREFIX + c)
                for c in temporal_columns(table)]
        return text.select(*cols, *keep)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def canonical(col: Column, values: list[str]) -> Column:
    """Trimmed text mapped to its canonical spelling ignoring case; unknown values kept trimmed."""
    pairs = []
    for v in values:
        pairs += [F.lit(v.lower()), F.lit(v)]
    lookup = F.create_map(*pairs)
    trimmed = strip_ws(col)
    return F.coalesce(lookup[F.lower(trimmed)], trimmed)


def normalise(df: DataFrame, table: str) -> DataFrame:
    """Trim every string column and canonicalise the coded ones; keeps all rows and columns."""
    coded = CANONICAL.get(table, {})
    out = []
    for f in df.schema.fields:
        if f.name.startswith(RAW_TEXT_PREFIX):
            out.append(F.col(f.name))
        elif f.name in coded:
            out.append(canonical(F.col(f.name), coded[f.name]).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(strip_ws(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def drop_hidden(df: DataFrame) -> DataFrame:
    hidden = [c for c in df.columns if c.startswith(RAW_TEXT_PREFIX)]
    return df.drop(*hidden) if hidden else df


@dataclass
class Tables:
    """The five normalised core tables of one data folder."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame
    stored_usage: DataFrame | None = None
    derived: dict = field(default_factory=dict, repr=False, compare=False)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def usage(self) -> DataFrame:
        """Usage records with exact repeats counted once (the analytic grain)."""
        return self.feature_usage.dropDuplicates() if self.stored_usage is None else self.stored_usage


def store_usage(spark: SparkSession, t: Tables, output_dir: str | None = None) -> Tables:
    """The same tables with usage records written once, each with its number of exact repeats.

    Results that count repeats once then read the stored rows instead of comparing all records
    again. Records of a subscription and feature are stored together, so sums over them are small.
    """
    columns = t.feature_usage.columns
    counted = t.feature_usage.repartition("subscription_id", "feature_name").groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("_times"))
    counted = write_table(spark, counted, "feature_usage", output_dir)
    every = counted.withColumn("_time", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*columns)
    return replace(t, feature_usage=every, stored_usage=counted.select(*columns), derived={})


def load_raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, base, t) for t in config.TABLES}


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Read and normalise the five core tables of a data folder."""
    raw = load_raw(spark, base)
    return Tables(**{t: drop_hidden(normalise(df, t)) for t, df in raw.items()})


def tables_from(frames: dict[str, DataFrame]) -> Tables:
    """Normalise already loaded frames (for callers holding DataFrames)."""
    return Tables(**{t: drop_hidden(normalise(frames[t], t)) for t in config.TABLES})
