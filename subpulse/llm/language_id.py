"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits. One binary logistic model per bit
reads relative frequencies of hashed three-byte letter sequences and predicts
that bit; the language whose codeword loses least, each bit weighted by how well
its model does on the training rows, is chosen. A few wrong bits therefore do
not change the answer, and a near tie is reported as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.words import bounded_batches, share_of, slices, table, text_buffers

BUCKETS = 1024
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Square roots of n-gram frequencies per row, and whether the row has a letter at all."""
    data, at = text_buffers(column)
    rows = len(at) - 1
    folded = _LETTERS[data].astype(np.uint32)
    out = np.zeros((rows, BUCKETS))
    if len(data) > 2:
        code = folded[:-2] * np.uint32(0x9E3779B1) + folded[1:-1] * np.uint32(0x85EBCA6B) + folded[2:] * np.uint32(0xC2B2AE35)
        code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(22)
        row = np.repeat(np.arange(rows), np.diff(at))[:-2]
        keep = (row == np.repeat(np.arange(rows), np.diff(at))[2:]) & (folded[1:-1] != 32)
        out = np.bincount(row[keep] * BUCKETS + code[keep], minlength=rows * BUCKETS).reshape(rows, BUCKETS).astype(float)
    out = np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))
    ascii_letters = np.concatenate([[0], np.cumsum((folded > 32) & (folded < 128))])
    letter = ascii_letters[at[1:]] > ascii_letters[at[:-1]]
    for i in np.flatnonzero(~letter & (np.diff(at) > 0)):
        letter[i] = any(c.isalpha() for c in bytes(data[at[i]:at[i + 1]]).decode("utf-8", "replace"))
    return out, letter


def codewords(languages: int, bits: int = 31) -> np.ndarray:
    """One row of +1/-1 per language: all distinct two-way splits if they fit in ``bits``, else spread random ones."""
    if languages < 2:
        return np.ones((languages, 0))
    if 2 ** (languages - 1) - 1 <= bits:
        return np.array([(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1)][1:]).T
    random, best = np.random.default_rng(7), None
    for _ in range(200):
        code = random.choice([-1, 1], (languages, max(bits, 4 * int(np.ceil(np.log2(languages))))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        gap = (code @ code.T - code.shape[1] * np.eye(languages)).max() - code.shape[1]
        if best is None or gap < best[0]:
            best = (gap, code)
    return best[1]


def fit(training: DataFrame, text: str = "text", language: str = "lang", per_language: int = 600) -> dict:
    """Train on at most about ``per_language`` rows of each language, picked by a hash of the text."""
    known = training.filter(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("lang"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    code = codewords(len(languages))
    model = {"languages": languages, "code": code, "weights": np.zeros((BUCKETS, code.shape[1])),
             "bias": np.zeros(code.shape[1]), "trust": np.ones(code.shape[1])}
    if len(languages) < 2:
        return model
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])[F.col("lang")]
    sample = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, letter = profiles(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").filter(pa.array(letter)), pa.array(list(values[letter]), pa.list_(pa.float64()))], ["lang", "values"])

    rows = (sample.mapInArrow(features, "lang string, values array<double>").repartition(4)
            .select("lang", array_to_vector("values").alias("features")).persist())
    if rows.isEmpty():  # no labelled text has a letter, so there is nothing to tell languages by
        return fit(training.limit(0), text, language)

    def train(bit: int) -> None:
        positive = [x for x, c in zip(languages, code[:, bit]) if c > 0]
        marked = rows.withColumn("label", F.col("lang").isin(positive).cast("double"))
        found = LogisticRegression(maxIter=12, regParam=1e-4, standardization=False).fit(marked)
        model["weights"][:, bit] = found.coefficients.toArray()
        model["bias"][bit] = np.clip(found.intercept, -50, 50)
        model["trust"][bit] = max(2 * found.summary.accuracy - 1, 0.01)

    for bit in range(code.shape[1]):  # one after the other: every pass sends out new weights, and side by side these fill the driver's memory
        train(bit)
    rows.unpersist()
    return model


def decode(model: dict, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest codeword, its share of belief (0 to 1), and whether the runner-up is close."""
    if not model["code"].shape[1]:
        return np.zeros(len(values), int), np.ones(len(values)), np.zeros(len(values), bool)
    margin = np.clip(values @ model["weights"] + model["bias"], -30, 30)
    trust = model["trust"] / model["trust"].sum()
    loss = np.stack([np.logaddexp(0, -margin * c) @ trust for c in model["code"]], axis=1)
    belief = np.exp(-(loss - loss.min(axis=1, keepdims=True)) * len(trust))
    belief /= belief.sum(axis=1, keepdims=True)
    ordered = np.sort(belief, axis=1)
    return belief.argmax(axis=1), ordered[:, -1], ordered[:, -1] < 1.5 * ordered[:, -2]


def identify(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, lang_score and lang_ambiguous to ``keep`` (default: all columns).

    A null text, an empty one or one without any letter gets ``und`` with score 0,
    as does every text if the model saw no language. Columns of ``docs`` with the
    added names are replaced. Repeated rows each get their row.
    """
    bounded_batches(docs.sparkSession)
    added = ("lang_pred", "lang_score", "lang_ambiguous")
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)], F.col(text).alias("text"))
    languages = np.array([*model["languages"], UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, letter = profiles(part.column("text"))
            letter &= len(languages) > 1
            best, score, close = decode(model, values)
            best, score = np.where(letter, best, len(languages) - 1), np.where(letter, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(languages[best], pa.string()), pa.array(score), pa.array(close & letter)],
                [*part.schema.names[:-1], *added])

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
                       + ["lang_pred string", "lang_score double", "lang_ambiguous boolean"])
    found = source.mapInArrow(label, schema)
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], *added)


def drop_unidentified(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` without the rows whose text has no letter; the model learns from the rows' own ``language``."""
    names = docs.columns
    return identify(docs.withColumn("_text", F.col(text)), fit(docs, text, language), text="_text", keep=names).filter(
        F.col("lang_pred") != UNKNOWN).select(*names)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one document in four is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = share_of("doc_id", 4) == 2
    model = fit(docs.filter(~held_out))
    return identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous")
