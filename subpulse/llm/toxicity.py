"""Toxicity scores from boosted trees over a few dense features.

The lexicon is learned from the labelled rows: words and word beginnings that
toxic texts hold far more often than clean ones. Each text then becomes a short
vector of densities, on which gradient-boosted trees are trained. Isotonic
regression on rows the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.words import LOWER, bounded_batches, find_words, mix, share_of, slices, table

# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = ("you your yours yourself tu te toi ton ta tes vous votre vos "
                 "du dich dir dein deine ihr euch euer tú usted ustedes vosotros")
# Characters written in place of a letter to dodge word lists, and the letter they stand for.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
NEAR_WORDS = 8
BEGINNINGS = (4, 5, 6)
SAMPLE_TOXIC, SAMPLE_CLEAN = 3000, 6000
LEAST_RATIO = 8.0

_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), ord("@"), ord("$")]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!?*#%&"]] = True
_FOLD = LOWER.copy()
for _sign, _meant in LOOK_ALIKES.items():
    _FOLD[ord(_sign)] = ord(_meant)


def lexicon_keys(words) -> np.ndarray:
    """Hashes under which each word can be listed: the whole word, and its beginnings where it is longer (else 0)."""
    keys = [words.hash]
    for n in BEGINNINGS:
        begin = mix(words.bytes.hash(words.start, np.minimum(words.start + n, words.end)), n)
        keys.append(np.where(words.end - words.start > n, begin, np.uint64(0)))
    return np.stack(keys)


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def dense_features(column: pa.Array, lexicon: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Ten numbers per text; an empty or null text gives zeros."""
    words, rows = find_words(column, _FOLD, _TOKEN), len(column)
    strength = np.zeros(len(words.row))
    if len(lexicon):
        for key in lexicon_keys(words):
            at = np.minimum(np.searchsorted(lexicon, key), len(lexicon) - 1)
            strength = np.maximum(strength, np.where(lexicon[at] == key, weight[at], 0))
    hit = strength > 0
    strongest = np.zeros(rows)
    np.maximum.at(strongest, words.row[hit], strength[hit])

    address = np.isin(words.hash, find_words(pa.array([SECOND_PERSON]), _FOLD, _TOKEN).hash)
    addressed, place = _sums(address), np.arange(len(words.row))
    near = hit & (addressed[np.minimum(place + NEAR_WORDS + 1, len(place))] > addressed[np.maximum(place - NEAR_WORDS, 0)])

    letter, capital, mark = (_sums(kind[words.data]) for kind in (_LETTER, _CAPITAL, _MARK))
    letters, capitals = letter[words.end] - letter[words.start], capital[words.end] - capital[words.start]
    mixed = (letters > 0) & (letters < words.end - words.start)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, weights=values, minlength=rows)

    per_word = np.maximum(np.diff(words.first), 1)
    return np.stack([
        total(hit) / per_word, np.log1p(total(hit)), total(strength) / per_word, np.log1p(total(strength)), strongest,
        total(near) / per_word, total(address) / per_word, total((capitals > 1) & (capitals == letters)) / per_word,
        np.diff(mark[words.at]) / per_word, total(mixed) / per_word], axis=1)


def _document_counts(texts: DataFrame, listed: np.ndarray | None = None) -> DataFrame:
    """Number of texts that hold each lexicon key (only those ``listed``, if given)."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = find_words(part.column("text"), _FOLD, _TOKEN)
            every = lexicon_keys(words)
            found = [np.unique(every[:, a:b]) for a, b in zip(words.first, words.first[1:])]
            if listed is not None:
                found = [np.intersect1d(x, listed, assume_unique=True) for x in found]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            keep = keys != 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(counts[keep])], ["key", "n"])

    return texts.select("text").mapInArrow(distinct, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def learn_lexicon(toxic: DataFrame, clean: DataFrame, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and weights of what one toxic text in a hundred holds (three at least) and clean ones hardly ever.

    The support threshold bounds the list: a text has few distinct keys, so only
    a hundred times as many can each be in one text of a hundred.
    """
    often = _document_counts(toxic).filter(F.col("n") >= max(3, n_toxic // 100)).toPandas()
    keys = np.sort(often["key"].to_numpy(np.int64).view(np.uint64))
    counts = dict(zip(often["key"], often["n"]))
    other = {r.key: r.n for r in _document_counts(clean, keys).collect()}
    signed = keys.view(np.int64)
    ratio = np.array([(counts[k] + 0.5) / (n_toxic + 1) * (n_clean + 1) / (other.get(k, 0) + 0.5) for k in signed])
    keep = ratio >= LEAST_RATIO
    return keys[keep], np.log(ratio[keep])


def with_features(docs: DataFrame, lexicon: np.ndarray, weight: np.ndarray) -> DataFrame:
    """Replace the column ``text`` by ``features``; the other columns stay."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = dense_features(part.column("text"), lexicon, weight)
            yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in others], pa.array(list(values), pa.list_(pa.float64()))],
                                             [*[f.name for f in others], "values"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["`values` array<double>"])
    return (docs.select(*[f"`{f.name}`" for f in others], "text").mapInArrow(compute, schema)
            .withColumn("features", array_to_vector("values")).drop("values"))


def fit(labelled: DataFrame) -> dict:
    """Train on ``labelled`` (text, toxic 0/1; other labels and null texts are ignored).

    At most about SAMPLE_TOXIC and SAMPLE_CLEAN rows are used, picked by a hash of
    the text. With one kind of label only, the model answers that label's rate.
    """
    bounded_batches(labelled.sparkSession)
    rows = labelled.filter(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", "toxic")
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2 or min(counts.values()) < 6:
        return {"rate": counts.get(1, 0) / max(sum(counts.values()), 1)}
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE_TOXIC / counts[1])).otherwise(min(1.0, SAMPLE_CLEAN / counts[0]))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sample = rows.filter(place < share * 1_000_003).withColumn("part", F.pmod(F.hash("text"), F.lit(10))).persist()
    sampled = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    lexicon, weight = learn_lexicon(sample.filter("toxic = 1"), sample.filter("toxic = 0"), sampled.get(1, 0), sampled.get(0, 0))
    ready = with_features(sample, lexicon, weight).withColumn("label", F.col("toxic").cast("double")).repartition(4).persist()
    early, late = ready.filter("part < 7"), ready.filter("part >= 7")
    if ready.select(F.col("part") < 7, "label").distinct().count() < 4:  # few different texts: one side lacks a label
        early = late = ready
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=11).fit(early)
    unseen = trees.transform(late).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(unseen.select("raw", "label"))
    sample.unpersist()
    ready.unpersist()
    return {"lexicon": lexicon, "weight": weight, "trees": trees, "calibration": calibration}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Replace the column ``text`` by ``score``, the probability that the text is toxic.

    Every row gets a score; null and empty texts are scored as texts without words.
    Equal calibrated values are ordered by the trees' own output, a thousandth at most.
    All other columns stay, but for one named ``score``.
    """
    if "rate" in model:
        return docs.drop("text").withColumn("score", F.lit(float(model["rate"])))
    bounded_batches(docs.sparkSession)
    # The models add columns of their own, so those of the table go by other names meanwhile.
    names = [c for c in docs.columns if c not in ("text", "score")]
    renamed = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)], "text")
    raw = (model["trees"].transform(with_features(renamed, model["lexicon"], model["weight"])).drop("prediction")
           .withColumn("raw", vector_to_array("probability")[1]))
    return model["calibration"].transform(raw).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)],
                                                      (0.999 * F.col("prediction") + 0.001 * F.col("raw")).alias("score"))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic of at most about SAMPLE_TOXIC and SAMPLE_CLEAN rows of ``docs`` that ``labels`` (doc_id, toxic) covers.

    Rows are picked by a hash of their id, so only ids meet the labels, and only the texts of
    the sample are read.
    """
    known = docs.select("doc_id").join(labels, "doc_id")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_TOXIC / max(counts.get(1, 0), 1)).otherwise(SAMPLE_CLEAN / max(counts.get(0, 0), 1))
    picked = known.distinct().filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    return docs.join(F.broadcast(picked), "doc_id").select("text", "toxic")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one document in three is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = share_of("doc_id", 3) == 1
    labels = table(spark, folder, "labels").filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit(labelled_sample(docs.filter(~held_out), labels))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.7).cast("int").alias("predicted"))
