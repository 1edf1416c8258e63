"""Token counts of texts, with a cache of counts that were found before.

A count is stored under the digest of its text and the digest of its tokenizer, so
copies of a text, and texts that an earlier run has seen, are encoded only once.
Texts are compared with the cache by digest alone; only those it lacks are sent to
the encoder, one of each. Their counts are appended, and every document then reads
its count from the cache.

The cache is a folder of Parquet files, one subfolder for each tokenizer. Two runs
that append at the same time may store a count twice, which changes nothing.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.hot_keys import hot_keys, join_spread
from subpulse.llm.words import bounded_batches, slices, table
from subpulse.session import scratch_path
from subpulse.sources.files import TemporaryTables, exists

STORED = "digest binary, n_tokens long"

# Up to this many missing digests (about 10 MB) are sent to all tasks, so that a run with little new text doesn't move the rest.
MOST_SENT = 100_000


def load_encoder(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """Function from texts to their numbers of tokens, without added special tokens, cuts or padding."""
    if kind == ".model":
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if kind == ".json":
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(found) for found in tokenizer.encode_batch(texts, add_special_tokens=False)]
    raise ValueError(f"no tokenizer library for {kind!r} files; give a .model or .json file")


def _counter(kind: str, model: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = load_encoder(kind, model)
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(encode(part.column("text").to_pylist()), pa.int64())], ["digest", "n_tokens"])
    return count


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    if not exists(spark, folder):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(folder)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text",
                 normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of any such columns (``_digest`` and ``_part`` go too).

    ``tokenizer`` is a .model (sentencepiece) or .json (tokenizers) file; its content, not
    its name, tells versions apart. ``cache`` is a folder that later runs can give again.
    ``normalise`` may map texts to a form that has the same count, such as lower case for a
    tokenizer that ignores case, so that more texts share an entry.

    A null text counts as empty. Repeated rows and ids keep a row each. An empty table gives
    an empty result.
    """
    spark = bounded_batches(docs.sparkSession)
    model = Path(tokenizer).read_bytes()
    kind = Path(tokenizer).suffix
    folder = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(kind.encode() + model).hexdigest()}"
    plain = F.coalesce(F.col(text), F.lit(""))
    form = normalise(plain) if normalise else plain
    digest = F.unhex(F.sha2(form.cast("binary"), 256))

    texts = docs.select(digest.alias("digest"), form.alias("text"))
    with TemporaryTables(spark) as tables:
        sizes = tables.store(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")), "text-digests")
        hot = hot_keys(sizes, "digest", "copies")
        missing = sizes.join(_read_cache(spark, folder), "digest", "left_anti").select("digest")
        few = missing.limit(MOST_SENT + 1).count() <= MOST_SENT
        if few:
            texts = texts.join(F.broadcast(missing), "digest", "left_semi")
        # One text for each digest is chosen before rows move, so copies don't meet in one task.
        once = texts.groupBy("digest").agg(F.first("text").alias("text"))
        if not few:
            once = once.join(missing, "digest", "left_semi")
        once.mapInArrow(_counter(kind, model), STORED).write.mode("append").parquet(folder)

    counts = _read_cache(spark, folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_bytes", "n_tokens", "_digest", "_part")]
    keyed = docs.select(*rest, F.octet_length(plain).cast("long").alias("n_bytes"), digest.alias("_digest"))
    return join_spread(keyed, counts.withColumnRenamed("digest", "_digest"), "_digest", hot).drop("_digest")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    The tokenizer defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    Without ``cache``, counts are kept for this run only.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer, cache or scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
