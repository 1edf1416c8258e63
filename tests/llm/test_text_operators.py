"""Operators on texts, compared with brute force on small made-up documents with odd rows."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from subpulse.llm import decontaminate, language_id, near_duplicates, repeated_lines, repeated_windows, toxicity

SCHEMA = "doc_id long, text string, lang string, score string"


def words(rng, n, stems=("ka", "lo", "mi", "ru", "te", "no")):
    return [rng.choice(stems) + rng.choice(stems) + rng.choice(stems) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, and null, empty, blank, one-word and very long ones."""
    rng = random.Random(4)
    passage, rows = words(rng, 60), []
    for i in range(30):
        own = words(rng, 80)
        rows += [own, [*own[:40], "changed", *own[41:]], own]
        rows.append([*words(rng, 15), *passage[i % 20:45 + i % 15], *words(rng, 10)])
    texts = [" ".join(r) for r in rows] + [None, "", " \n\t ", "Single", "SINGLE", "a b", "é ü", "x " * 60, " ".join(words(rng, 30_000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "clash") for i, t in texts], SCHEMA)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(len(w) - 1, 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    expected = {(i, len(sets[i]), find(i), find(i) == i) for i in sets}
    found = near_duplicates.near_duplicates(docs, n=2).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(texts)


def test_large_component_is_searched_without_losing_a_link(spark):
    rng = random.Random(9)
    base, rows = words(rng, 120), []
    for i in range(150):
        own = list(base)
        for k in rng.sample(range(120), rng.randint(0, 9)):
            own[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(own)))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    linked = {(a, b) for a in range(150) for b in range(a) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    root = list(range(150))
    for _ in range(150):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root))


def test_many_similar_texts_without_links_are_not_paired(spark, monkeypatch):
    rng, paired, pairs = random.Random(11), [], near_duplicates._mixed_pairs
    base, rows = words(rng, 120), []
    # Made-up variants of one text, each too far from the others, and a close copy of every tenth.
    for i in range(400):
        own = list(base)
        for k in rng.sample(range(120), 10):
            own[k] = f"edit{i}x{k}"
        rows.append((i, " ".join(own)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join([*own, "end"])))

    def counted(posts, percent):
        found = pairs(posts, percent)
        paired.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_mixed_pairs", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert sum(paired) < 10 * len(rows)


def test_drop_near_duplicates_keeps_one_row_of_repeated_rows(spark):
    rows = [(1, "a b c d e f", "en"), (1, "a b c d e f", "en"), (2, "A b c d e f", "en"), (None, "q r s t u v", None), (3, None, "en")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "q r s t u v"), (1, "a b c d e f"), (3, "")]


def test_repeated_windows_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        w = (text or "").encode().split()
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        rest = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(rest).hexdigest())
    found = repeated_windows.remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_repeated_lines_go_and_the_rest_stays_byte_for_byte(spark):
    rng = random.Random(2)
    block = "".join(f"shared line {i}\n" for i in range(40))
    rows = [(i, "".join(f"{x}\n" for x in words(rng, 5)) + block + f"own end {i}") for i in range(6)] + [(7, None), (8, ""), (9, "\n\n"), (10, "one line")]
    found = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].text == rows[0][1] and found[0].n_removed == 0
    for i in range(1, 6):
        assert found[i].n_removed >= 30 and found[i].text.endswith(f"own end {i}")
        assert found[i].n_lines - found[i].n_removed == len([x for x in found[i].text.split("\n") if x])
        assert found[i].text.startswith("".join(rows[i][1].splitlines(True)[:3]))
    assert [found[i].text for i in (7, 8, 9, 10)] == ["", "", "\n\n", "one line"]


def test_short_shared_passages_go_to_their_first_and_last_line(spark):
    rng = random.Random(5)

    def own():
        return [" ".join(words(rng, 6)) for _ in range(rng.randint(1, 5))]

    passages = [[" ".join(words(rng, 8)) for _ in range(2 + i % 4)] for i in range(40)]
    rows, kept = [(i, "\n".join([*own(), *p, *own()])) for i, p in enumerate(passages)], {}
    for i, p in enumerate(passages):
        before, after = own(), own()
        rows.append((100 + i, "\r\n".join([*before, *p, *after])))
        kept[100 + i] = (len(p), "\r\n".join([*before, *after]))
    rows += [(200, "x\nx\nx"), (201, "y\nz\nown\ny\nz\n"), (202, "alone\n" + rows[0][1].split("\n")[0])]
    found = {r.doc_id: (r.n_removed, r.text) for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i] for i in kept} == kept
    assert all(found[i] == (0, t) for i, t in rows[:40] + rows[80:81] + rows[82:])
    assert found[201] == (2, "y\nz\nown\n")


def test_benchmark_passages_are_found_reworded_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, 30))) for i in range(12)] + [(98, "too short"), (99, None)]
    reworded = items[3][1].split()
    reworded[4:7] = ["other", "words"]
    rows = [(i, " ".join(words(rng, 200))) for i in range(40)]
    rows += [(100, " ".join([*words(rng, 90), items[2][1].upper(), *words(rng, 50)])), (101, " ".join([*words(rng, 33), *reworded])), (102, None), (103, "")]
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 2), (101, 3)}


def test_short_items_of_frequent_words_are_found_among_rare_ones(spark):
    rng = random.Random(6)
    frequent = [f"f{i}" for i in range(60)]
    items = [(i, " ".join(rng.sample(frequent, rng.randint(5, 12)))) for i in range(100)]
    rows = [(1000 + i, " ".join(rng.sample(frequent, 40))) for i in range(200)]
    rows += [(i, " ".join([*(f"rare{i}x{k}" for k in range(50)), text, *(f"rare{i}y{k}" for k in range(50))])) for i, text in items]
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= {(r.doc_id, r.item_id) for r in found.filter("covered = 1").collect()}


def test_common_length_is_that_of_the_longest_common_subsequence():
    import numpy as np
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontaminate.common_length(np.array(a), np.array(b)) == best[-1][-1]


def test_languages_of_held_out_documents(spark, data_root):
    found = language_id.predict_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = found.filter("held_out").join(docs, "doc_id").selectExpr("avg(cast(lang = lang_pred as int)) as right", "count(*) as n").first()
    assert held.right > 0.97 and held.n > 150


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the hat", "en", "s")] * 5 + [(2, "der Hund und die Katze", "de", "s")] * 5
    model = language_id.fit(spark.createDataFrame(rows, SCHEMA))
    odd = spark.createDataFrame([(1, None, None, "s"), (2, "", None, "s"), (3, "12 !? 。", None, "s"), (4, "the hat", None, "s")], SCHEMA)
    assert [r.lang_pred for r in language_id.identify(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    untrained = language_id.fit(odd)
    assert {r.lang_pred for r in language_id.identify(odd, untrained).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_root):
    """The table's insults are made up; each held-out row was kept from training by its id's checksum."""
    found = {r.doc_id: r for r in toxicity.score_documents(spark, f"{data_root}/sf0.01").collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())
    held = [(r.toxic, found[r.doc_id].score) for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect() if found[r.doc_id].held_out]
    toxic, clean = ([s for t, s in held if t == k] for k in (1, 0))
    assert sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / (len(toxic) * len(clean)) > 0.75


def test_toxicity_without_labels_of_both_kinds(spark):
    rows = spark.createDataFrame([("a", 0), (None, 1)], "text string, toxic int")
    assert [r.score for r in toxicity.score(rows, toxicity.fit(rows)).collect()] == [0.0, 0.0]
