"""Toxicity, search, decontamination, near-duplicates and passages on small made-up corpora."""

import random

import numpy as np
import pytest

from ledgerline.llm import decontamination, near_duplicates, search, toxicity

SCHEMA = "doc_id long, text string"


def words(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(4000)}x" for _ in range(n)]


def edited(seed, text, every):
    return [w if i % every else f"new{seed}q{i}" for i, w in enumerate(text)]


def test_classifier_generalises_to_other_word_forms(spark):
    rng = random.Random(1)
    clean = lambda: " ".join(words(rng.random(), 60))
    insult = lambda: rng.choice(["grumblest", "grumbling", "grumbler", "grumbled"])
    rows = [(i, f"{clean()} {insult()} {clean()}" if i % 3 == 0 else clean(), int(i % 3 == 0)) for i in range(300)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], SCHEMA), spark.createDataFrame([(r[0], r[2]) for r in rows] + [(7777, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    odd = spark.createDataFrame([(1, f"{clean()} grumbly"), (2, clean()), (3, ""), (4, None)], SCHEMA)
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(odd, model).collect()}
    assert scores[1] > 0.7 > max(scores[2], scores[3]) and scores[3] == scores[4]
    assert toxicity.train(docs, labels.limit(0))[1] < 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-50, 50, (3000, 8))
    matrix[100:400] = matrix[100]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    vectors = spark.createDataFrame([*rows, (9000, None), (9001, [1, None])], "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(vectors.where("vec_id % 100 = 0"), vectors).collect()}
    for q in range(0, 3000, 100):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        assert [got[q, r] for r in range(1, 6)] == [(i, scores[i]) for i in best]
    big = np.array([[2**40, 3]], np.int64)
    assert search.products(big, np.array([[2**22, 1]], np.int64))[0, 0] == 2**62 + 3


def test_search_raises_its_bar_as_it_goes(spark, monkeypatch):
    """Blocks of one direction each, of which the first has the highest bound but no high score."""
    rng = np.random.default_rng(5)
    matrix = np.zeros((2000, 20), np.int64)
    for i in range(20):
        matrix[100 * i: 100 * i + 100, i] = rng.integers(500, 600, 100) + 10 * i
    matrix[:100, 1:] = np.where(rng.random((100, 19)) < 0.05, 400, 0)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, vector array<long>")
    chosen, keep = [], search.stored

    def recorded(df, name, *options):
        table = keep(df, name, *options)
        chosen.extend([table] if name == "chosen" else [])
        return table

    monkeypatch.setattr(search, "stored", recorded)
    monkeypatch.setattr(search, "BLOCK_ROWS", 50)
    queries = np.arange(20) % 3 + 1
    asked = spark.createDataFrame([(-1, queries.tolist()), (-2, queries.tolist()), (-3, [])], "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(asked, vectors).collect()}
    scores = matrix @ queries
    best = [(i, scores[i]) for i in np.lexsort((np.arange(2000), -scores))[:5]]
    assert [got[-1, r] for r in range(1, 6)] == [got[-2, r] for r in range(1, 6)] == best
    assert [got[-3, r] for r in range(1, 6)] == [(i, 0) for i in range(5)]
    counts = [t.where("bound > 0").count() for t in chosen]
    assert counts[0] == 2 and sum(counts) < 2 * 40 / 2


def test_search_without_queries_or_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3])], "vec_id long, vector array<long>")
    assert search.top_k(vectors.limit(0), vectors).count() == search.top_k(vectors, vectors.limit(0)).count() == 0
    assert [tuple(r) for r in search.top_k(vectors, vectors).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]


def test_other_numbers_and_names_are_still_the_same_question(spark):
    item = "Yesterday my friend Alice buys 5 apples for 2 dollars each, and then Alice sells 3.5 apples to her brother Bob."
    docs = [(1, "Once, my friend Carol buys 17 apples for 3 dollars each, and then Carol sells 4 apples to her brother Dan."),
            (2, "Once, my friend Carol buys 17 apples for 3 dollars each, and then Eve sells 4 apples to her brother Dan."), (3, item.upper()), (4, ""), (None, None)]
    docs, items = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contamination(docs, items).collect()}
    assert {(1, 7), (3, 7)} <= found and not {d for d, _ in found} & {2, 4, None}
    assert 2 in {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()}


def test_items_of_numbers_and_few_words_are_found_by_their_literal_text(spark):
    sums, short, dense = "Compute 37 * 41 + 19 - 6 * 8", "Who wrote Hamlet?", "Trains leave at 3, 4, 5, 6, 7"
    docs = [(1, f"An exercise: {sums} and so on"), (2, "An exercise: Compute 38 * 42 + 20 - 7 * 9 and so on"), (3, f"They asked me: {short.lower()} I did not know"),
            (4, "Who wrote this, Hamlet?"), (5, "Today trains leave at 3, 4 and noon"), (6, "Today trains leave at 8, 9, 10, 11, 12 or later")]
    items = spark.createDataFrame([(1, sums), (2, short), (3, dense)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contamination(spark.createDataFrame(docs, SCHEMA), items).collect()}
    assert found == {(1, 1), (3, 2), (6, 3)}


def test_one_inconsistent_name_leaves_the_verbatim_rest_of_an_item(spark):
    text = words("i", 57)
    item = " ".join([*text[:10], "Alice", *text[10:40], "Alice", *text[40:]])
    docs = spark.createDataFrame([(1, "Eve".join(item.rsplit("Alice", 1)))], SCHEMA)
    found, = decontamination.contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert found.share == pytest.approx(50 / 55)


def test_signatures_estimate_weighted_similarity():
    elements, weights = np.arange(400, dtype=np.uint64), np.ones(400)
    both = np.concatenate([elements[:300], elements[:300]])
    other = np.concatenate([weights[:300], np.full(300, 0.6)])
    signed = near_duplicates.signatures(both, other, np.array([0, 300, 600, 600]), 2000)
    assert (signed[0] == signed[1]).mean() == pytest.approx(0.6, abs=0.05) and np.isinf(signed[2]).all()


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    base, texts = words(0, 200), []
    texts += [edited(i, base, every) for i, every in enumerate([200, 90, 60, 45, 30, 12, 8] * 4)] + [base] * 5 + [words(i, 80) for i in range(1, 30)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(500, ""), (501, None), (502, "Two words"), (503, "two, WORDS!"), (None, "alone here")]
    got = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    found, weights, at = near_duplicates.weighted_shingles([t or "" for _, t in rows[:-1]])
    sets = [(found[a:b], weights[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    expected = {r[0]: r[0] for r in rows[:-1]}
    for i, (a, _) in enumerate(rows[:-1]):
        for j, (b, _) in enumerate(rows[:i]):
            if len(sets[i][0]) and len(sets[j][0]) and near_duplicates.similarity(sets[i], sets[j]) >= 0.8:
                old, new = max(expected[a], expected[b]), min(expected[a], expected[b])
                expected = {k: new if v == old else v for k, v in expected.items()}
    assert {k: v for k, v in got.items() if k in expected} == expected and len(got) == len(rows)


def test_one_row_of_each_class_stays(spark):
    one, two, three = (" ".join(words(i, 40)) for i in (1, 2, 3))
    rows = [(5, one), (5, one), (None, two), (None, two), (None, two), (7, three), (5, three), (9, one), (8, "")]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(5, one), (None, two), (5, three), (8, "")], key=str)
