"""Allow or block URLs by given rules, and by mined token combinations where no rule fits.

A URL becomes at most seven tokens, one per position (top-level domain, domain, host,
first two folders, file ending, first query parameter). URLs that a given rule decides
are the labelled examples: FP-growth finds the token combinations that are frequent
among them, and those that nearly always go with one verdict become rules. Mined rules
are posted under their rarest token, so a URL only meets rules it shares that token with.

Everything runs as DataFrame expressions and Spark's own FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.components import stored
from subpulse.llm.words import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
MIN_SUPPORT, MIN_CONFIDENCE, DEFAULT = 0.002, 0.8, "allow"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and query of a URL; all empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (length, rule, verdict) of the longest fitting rule, or null. A rule also fits subdomains of its host."""
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in rules]
    return F.greatest(*fits, none, none)


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """Tokens marked with their position; positions that a URL lacks are left out."""
    folder = lambda i: F.regexp_extract(path, rf"^/(?:[^/]*/){{{i}}}([^/]+)/", 1)
    parts = {"tld": F.substring_index(host, ".", -1), "domain": F.substring_index(host, ".", -2), "host": host,
             "dir1": folder(0), "dir2": folder(1), "ending": F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1),
             "query": F.regexp_extract(query, r"^([^=&]+)", 1)}
    return F.array_compact(F.array(*[F.when(part != "", F.concat(F.lit(f"{name}="), part)) for name, part in parts.items()]))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """post, antecedent, verdict, confidence, support of the rules found in ``labelled`` (tokens, verdict).

    Seven positions and the support bound the number of rules, whatever the number of URLs.
    """
    marked = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), F.col("verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    single = model.freqItemsets.filter("size(items) = 1").select(F.col("items")[0].alias("token"), F.col("freq"))
    rules = (model.associationRules.filter(F.col("consequent")[0].startswith("verdict="))
             .filter(~F.exists("antecedent", lambda x: x.startswith("verdict=")))
             .select(F.array_sort("antecedent").alias("antecedent"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"), "confidence", "support"))
    tokens = rules.select("*", F.explode("antecedent").alias("token")).join(single, "token")
    return tokens.groupBy("antecedent", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("post"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``pages`` with host, path, rule, verdict and ``mined`` (the combination that decided, or null).

    The longest given rule wins. Otherwise the mined rule with the highest confidence
    decides, then support, then the shorter one. Where none matches, or no URL fits a
    given rule, the verdict is ``default``. Columns of ``pages`` with these names are
    replaced; every row, repeated ones too, gets one row.
    """
    added = ("host", "path", "rule", "verdict", "mined")
    names = [c for c in pages.columns if c not in added]
    host, path, query = split_url(F.col(url))
    parts = pages.select(*names, host.alias("host"), path.alias("path"), query.alias("_query"))
    parts = parts.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("_given"),
                         url_tokens(F.col("host"), F.col("path"), F.col("_query")).alias("_tokens"))
    parts = stored(parts.withColumn("_row", F.monotonically_increasing_id()), "urls")
    labelled = parts.filter("_given is not null").select(F.col("_tokens").alias("tokens"), F.col("_given.verdict").alias("verdict"))
    if labelled.isEmpty():
        return parts.select(*names, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"),
                            F.lit(None).cast("string").alias("mined"))
    mined = stored(mine_rules(labelled), "url-rules")
    open_ = parts.filter("_given is null").select("_row", "_tokens", F.explode("_tokens").alias("post"))
    best = (open_.join(mined, "post").filter("size(array_except(antecedent, _tokens)) = 0").groupBy("_row").agg(F.max(F.struct(
        "confidence", "support", (-F.size("antecedent")).alias("short"), F.array_join("antecedent", " & ").alias("mined"), "verdict")).alias("_best")))
    return parts.join(best, "_row", "left").select(
        *names, "host", "path", F.col("_given.rule").alias("rule"),
        F.coalesce("_given.verdict", "_best.verdict", F.lit(default)).alias("verdict"), F.col("_best.mined").alias("mined"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), RULES).select("page_id", "host", "path", "rule", "verdict", "mined")
