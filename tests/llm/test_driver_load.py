"""Work that the operators give Spark's driver at a time."""

from pyspark.ml.classification import LogisticRegression

from subpulse.llm import components, language_id, near_duplicates


def test_near_duplicates_plans_few_joins_at_once(spark, monkeypatch):
    joins = []

    def counted(df, *name):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return kept(df, *name)

    kept = components.stored
    monkeypatch.setattr(components, "stored", counted)
    monkeypatch.setattr(near_duplicates, "stored", counted)
    # Made-up texts: the first two differ in one word of forty.
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), "something else entirely, in a few words"]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2}
    assert max(joins) <= 16, joins


def test_language_models_are_fitted_one_after_the_other(spark, monkeypatch):
    running, most = [], []

    class Watched(LogisticRegression):
        def fit(self, dataset):
            running.append(self)
            most.append(len(running))
            try:
                return super().fit(dataset)
            finally:
                running.remove(self)

    monkeypatch.setattr(language_id, "LogisticRegression", Watched)
    # Made-up sentences, five of each language.
    said = {"en": "the house is by the water", "de": "das Haus steht am Wasser", "fr": "la maison est au bord de l'eau", "es": "la casa está junto al agua"}
    rows = [(f"{text} {i}", lang) for lang, text in said.items() for i in range(5)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model["code"].shape[1] == len(most) == 7
    assert max(most) == 1
