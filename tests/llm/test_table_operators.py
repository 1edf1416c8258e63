"""Mixing, sharding, URL rules and nearest neighbours on small made-up tables with odd rows."""

import random

import numpy as np

from subpulse.llm import posting_lists, shards, source_mix, url_rules
from subpulse.llm.components import connected


def test_mix_comes_near_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(1)
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", int(n)) for i, n in enumerate(rng.integers(0, 300, 900))] + [(5, "s2", 40)] * 2 + [(None, "s1", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = [sorted(source_mix.plan_copies(docs).collect(), key=str) for _ in range(2)]
    assert found[0] == found[1] and max(r.copies for r in found[0]) <= 3
    times = {(5, "s2", 40): 2 + ((5, "s2", 40) in rows[:900])}
    for source in ("s0", "s1", "s2", None):
        own = [r for r in found[0] if r.source == source]
        taken = sum(r.copies * r["size"] * times.get((r.doc_id, r.source, r["size"]), 1) for r in own)
        assert abs(taken - own[0].target) <= 0.01 * own[0].target


def test_targets_stop_at_the_cap_and_pass_on_the_excess():
    assert source_mix.fill_targets([100, 100, 10, 0], [1, 2, 3, 1], 3) == [60, 120, 30, 0]


def test_shards_are_even_whole_and_gapless(spark):
    rows = [(i, "x" * (i * 37 % 400)) for i in range(800)] + [(i, "copy") for i in range(900, 1500)] + [(2000, None), (2001, None), (2002, "")]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    total = [0] * 8
    for s in range(8):
        own = [r for r in found if r.shard == s]
        total[s] = sum(r["size"] for r in own)
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert len(found) == len(rows) and max(total) < 1.02 * min(total)
    assert len({r.shard for r in found if 900 <= r.doc_id < 1500}) == 1
    assert len({r.shard for r in found if r.doc_id in (2000, 2001)}) == 1


def test_best_fit_takes_the_tightest_bin_and_large_groups_stand_alone():
    assert shards.best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    placed = shards.pack_evenly([90, 5, 5, 5, 5, 5, 5], 4)
    assert placed[0] not in placed[1:] and sorted(placed.count(s) for s in set(placed[1:])) == [2, 2, 2]
    rng = np.random.default_rng(0)
    sizes = sorted(map(int, rng.integers(1, 100, 5000)), reverse=True)
    placed = shards.best_fit(sizes, 1000)
    assert np.bincount(placed, weights=sizes).max() <= 1000 and max(placed) + 1 <= -(-sum(sizes) // 1000) + 1


def test_empty_tables_give_empty_results(spark):
    assert shards.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert source_mix.plan_copies(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    assert posting_lists.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_urls_follow_the_longest_rule_and_then_what_was_mined(spark):
    urls = ["HTTP://WWW.Example.org/es/a", "http://example.org/en/12?q", "http://a.org/x", "http://b.com/fr/1", "http://b.com/de/1", "http://b.com/de",
            "no scheme", None, "http://notorg/x", "http://c.net/de/x", "http://c.net?a/b"]
    urls += [f"http://h{i}.com/de/{i}" for i in range(30)] + [f"http://h{i}.com/fr/{i}" for i in range(30)]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_rules.RULES).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found[:6]] == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
                                                        ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow")]
    assert (found[0].host, found[0].path) == ("www.example.org", "/es/a") and (found[10].host, found[10].path) == ("c.net", "")
    assert [(r.host, r.path) for r in found[6:8]] == [("", "")] * 2 and found[8].rule is None
    assert (found[9].rule, found[9].verdict) == (None, "block") and len(found) == len(urls)


def test_nearest_vectors_reach_the_recall_and_odd_ones_take_no_part(spark):
    x = np.random.default_rng(3).standard_normal((3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [1.0]), (None, x[0].tolist())]
    rows += [(4000 + i, x[20].tolist()) for i in range(50)]
    found = posting_lists.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    good = [(i, v) for i, v in rows if i is not None and (i < 3000 or i >= 4000)]
    ids, matrix, hit, n = np.array([i for i, _ in good]), np.array([v for _, v in good]), 0, 0
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for q in ids[ids % 20 == 0]:
        score = matrix @ matrix[ids == q][0]
        score[ids == q] = -np.inf
        best = ids[np.lexsort((ids, -score.round(9)))][:20]
        got = [by_query[q][k][0] for k in range(1, 21)]
        hit, n = hit + len(set(best.tolist()) & set(got)), n + 20
        assert np.isclose(by_query[q][1][1], score[ids == got[0]][0])
    assert hit / n >= 0.9 and set(by_query) == set(ids[ids % 20 == 0].tolist())


def test_components_join_earlier_ones(spark):
    rng = random.Random(9)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7)]
    rng.shuffle(pairs)
    root = list(range(500))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    half = [spark.createDataFrame(p, "a long, b long") for p in (pairs[:120], pairs[120:])]
    found = connected(half[1], connected(half[0])).collect()
    assert {r.node: r.root for r in found} == {i: find(i) for p in pairs if p[0] != p[1] for i in p}
    assert len(found) == len({r.node for r in found})
