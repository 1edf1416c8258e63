"""Small but legal tables that leave little to learn from or search in. All texts and vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from subpulse.llm import decontaminate, language_id, posting_lists, toxicity


def test_toxicity_of_few_different_texts(spark):
    rows = [("you awful fool", 1)] * 8 + [("a calm day", 0)] * 8
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(1, "you awful fool", 5.0, "x"), (2, None, 6.0, "y")], "doc_id long, text string, prediction double, features string")
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert (found[1].prediction, found[2].features) == (5.0, "y") and all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_letters(spark):
    training = spark.createDataFrame([("123", "aa"), ("45 6", "bb")] * 3, "text string, lang string")
    found = language_id.identify(spark.createDataFrame([("words",), ("7",)], "text string"), language_id.fit(training))
    assert [r.lang_pred for r in found.collect()] == ["und", "und"]


def test_benchmark_of_one_item(spark):
    item = "which river runs through the old town by the mill"
    docs = spark.createDataFrame([(1, f"before it {item} and after"), (2, "nothing of that kind here at all")], "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.covered) for r in found] == [(1, 7, 1.0)]


def test_neighbours_in_clusters_smaller_than_their_number(spark):
    rng = np.random.default_rng(3)
    x = rng.permutation(np.repeat(rng.normal(size=(250, 16)), 12, axis=0) + 0.05 * rng.normal(size=(3000, 16)))
    found = posting_lists.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    score = x[::50] @ x.T
    score[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    true = {(50 * q, int(v)) for q, row in enumerate(score) for v in np.argsort(-row)[:20]}
    assert len(found) == 60 * 20 and len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)


def test_neighbours_among_equal_vectors(spark):
    equal = spark.range(500).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    found = posting_lists.nearest(equal, "vec_id = 0", k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 5.0), (2, 5.0), (3, 5.0)]


def test_no_list_within_the_ratio_is_missed_when_many_are():
    centroids, points = np.random.default_rng(5).standard_normal((400, 8)), np.random.default_rng(6).standard_normal((30, 8))
    far = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    near = far <= 1.6 * far.min(1)[:, None]
    row, found = posting_lists.search_graph(points, centroids, posting_lists.build_graph(centroids), 1.6, 400)
    many = near.sum(1) > posting_lists.BEAM
    got = np.zeros_like(near)
    got[row, found] = True
    assert many.sum() > 5 and (got[many] == near[many]).all()
