"""Token counts, prefix trees and vector codes, compared with brute force on small made-up tables with odd rows."""

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subpulse.llm import hot_keys, prefix_tree, token_counts, vector_codes


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Made-up texts: null, empty, blank, repeated, with special strings of tokenizers, and a long one.
TEXTS = [None, "", " \n\t ", "one two", "one two", "<s> </s> <|endoftext|>", "  Café 中文 \U0001f600 12345", "word " * 9000, *["same text"] * 30]


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_token_counts_match_the_tokenizers_own(spark, tmp_path, monkeypatch, most_sent):
    monkeypatch.setattr(token_counts, "MOST_SENT", most_sent)
    docs = spark.createDataFrame([(i // 2, t, "clash", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string, n_tokens int")
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), str(tmp_path))
    assert sorted(map(tuple, found.select("doc_id", "digest", "n_bytes", "n_tokens").collect())) == sorted(
        (i // 2, "clash", len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(TEXTS))
    if not most_sent:
        return
    other = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), str(tmp_path))
    assert sorted(r.n_tokens for r in found.collect()) == sorted(len(other.encode(t or "", add_special_tokens=False)) for t in TEXTS)


def test_stored_counts_are_used_and_only_new_texts_are_added(spark, tmp_path):
    model = tokenizer("piece_bpe_32k.model")
    token_counts.count_tokens(spark.createDataFrame([(1, "old text")], "doc_id long, text string"), model, str(tmp_path)).collect()
    [folder] = tmp_path.iterdir()
    # A count that no tokenizer would give shows that it comes from the cache.
    spark.createDataFrame([("planted",)], "text string").select(
        F.unhex(F.sha2("text", 256)).alias("digest"), F.lit(777).cast("long").alias("n_tokens")).write.mode("append").parquet(str(folder))
    docs = spark.createDataFrame([(1, "old text"), (2, "planted"), (3, "new text"), (4, "new text")], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model, str(tmp_path)).collect()}
    assert found[2] == 777 and found[3] == found[4] and spark.read.parquet(str(folder)).count() == 3


def test_token_counts_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"), str(tmp_path)).collect() == []
    with pytest.raises(ValueError):
        token_counts.load_encoder(".txt", b"")


def test_rows_of_hot_keys_are_joined_once(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("k"), "id")
    facts = rows.groupBy("k").agg(F.count("*").alias("n"))
    hot = hot_keys.hot_keys(facts, "k", "n")
    assert hot == [1]
    joined = hot_keys.join_spread(rows, facts, "k", hot).collect()
    assert len(joined) == 1000 and all(r.n == (900 if r.k == 1 else 1) for r in joined)


def brute_force_tree(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return {(len(p), m[0], members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(p)).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_prefix_tree_matches_brute_force_for_any_block_size(spark, block):
    rng = random.Random(5)
    # Made-up turns from a few texts, so that conversations share openings; 40 are alike, and some have no turn.
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é ü"])) for _ in range(rng.randrange(6))] for i in range(60)}
    conversations |= {i: [("user", "hi"), ("assistant", "same")] for i in range(60, 100)} | {500: [("user", "long")] * 300}
    rows = [(c, k, role or None, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", "x")], "conv_id long, turn long, role string, text string, node string")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree.prefix_tree(turns, every, block=block).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256").collect()
    expected = brute_force_tree(conversations)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_prefix_tree_without_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


@pytest.mark.parametrize("scale", [3, 200, 60_000_000])
def test_ball_search_finds_what_a_full_search_finds(scale):
    random_numbers = np.random.default_rng(6)
    x, book = (np.floor(random_numbers.normal(size=(n, 4)) * scale).astype(np.int64) for n in (3000, 64))
    book[10] = book[3]
    expected = ((x[:, None] - book[None]) ** 2).sum(2).argmin(1)
    assert (vector_codes.nearest_of_all(x, book) == expected).all()
    for start in (expected, random_numbers.integers(0, 64, len(x))):
        assert (vector_codes.nearest_in_balls(x, start, book) == expected).all()


def brute_force_codes(rows, entries, rounds):
    rows = sorted((r for r in rows if r[1] and all(v is not None and math.isfinite(v) for v in r[1])), key=lambda r: r[0])
    x = np.array([[math.floor(1024 * v) for v in r[1]] for r in rows]).reshape(len(rows), 4, -1).transpose(1, 0, 2)
    books = x[:, :entries].copy()
    for left in range(rounds, -1, -1):
        far = ((x[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = far.argmin(2)
        for p, e in np.ndindex(*books.shape[:2]):
            if left and (codes[p] == e).any():
                books[p, e] = x[p][codes[p] == e].sum(0) // (codes[p] == e).sum()
    return {(r[0], bytes(c.tolist()), int(e)) for r, c, e in zip(rows, codes.T, far.min(2).sum(0))}, books


def test_vector_codes_match_brute_force(spark):
    random_numbers = np.random.default_rng(7)
    rows = [(i, random_numbers.normal(size=8).round(2).tolist(), "clash") for i in range(300)]
    rows += [(i, rows[0][1], "clash") for i in range(300, 500)]
    odd = [(600, None, "x"), (601, [None] * 8, "x"), (602, [math.nan] * 8, "x"), (603, [math.inf] * 8, "x"), (604, [], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string")
    found, books = vector_codes.compress(vectors, "vec_id", "embedding", entries=16)
    expected, expected_books = brute_force_codes(rows, 16, 4)
    assert {(r.vec_id, bytes(r.code), r.error) for r in found.collect()} == expected and (books == expected_books).all()


def test_vector_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, books = vector_codes.compress(spark.createDataFrame([], schema), "vec_id", "embedding")
    assert found.collect() == [] and books.size == 0
    [row] = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 4), (2, [0.5] * 8), (3, None)], schema), "vec_id", "embedding")[0].collect()
    assert (row.vec_id, row.error) == (1, 0)
