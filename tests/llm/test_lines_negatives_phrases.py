"""Repeated lines, hard negatives and collocations against brute force on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import hard_negatives, phrases, repeated_lines

BLANKS = " \t\n\x0b\f\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def key(line):
    return line.strip(BLANKS).translate(LOWER)


def stripped(rows, least_length=40, least_documents=5):
    """Texts by brute force: rows of one id count as one document, and a missing id comes before all others."""
    rank = lambda i: -10**9 if i is None else i
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(i))
    goes = lambda i, line: len(key(line)) >= least_length and len(holders[key(line)]) >= least_documents and max(holders[key(line)]) != rank(i)
    return Counter((i, "\n".join(x for x in (text or "").split("\n") if not goes(i, x))) for i, text in rows)


def line_corpus():
    rng = random.Random(5)
    notices = [f"Notice {i}: this text was made up for a test, all rights reserved" for i in range(6)]
    rows = []
    for i in range(1, 60):
        lines = [f"line {rng.randrange(10**6)} of document {i} which nobody else has, or hardly"] + rng.sample(notices, rng.randrange(5)) + ["short"]
        lines += [f"\t{notices[0].upper()} \r"] * (i % 3)
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    long = "\n".join([notices[1], *(f"a long text with many lines, this is the one at place {i}" for i in range(5000)), notices[2]])
    return [*rows, rows[3], (7, notices[3]), (None, notices[0]), (None, f"x\n{notices[4]}"), (100, ""), (101, None), (102, "\n\n"), (20, long)]


def test_repeated_lines_equal_brute_force(spark):
    rows = line_corpus()
    documents = spark.createDataFrame([(*r, "kept", n) for n, r in enumerate(rows)], "doc_id long, text string, places string, `row` int")
    found = repeated_lines.without_repeated_lines(documents, batches=5).collect()
    assert Counter((r.doc_id, r.text) for r in found) == stripped(rows)
    assert {r.places for r in found} == {"kept"}
    given = {n: (text or "").count("\n") + 1 for n, (_, text) in enumerate(rows)}
    assert all(r.lines_before == given[r.row] and (not r.text or r.lines_before - r.lines_dropped == r.text.count("\n") + 1) for r in found)
    assert sorted(r.row for r in found) == list(range(len(rows)))


def test_runs_are_merged_by_level(spark):
    runs = repeated_lines.LineRuns(fanout=2)
    for last in (9, 6, 3):
        runs.add(spark.createDataFrame([(i, 1, i % 2) for i in range(last - 2, last + 1)], "doc_id long, hash1 long, hash2 long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert {r.hash2: (r.documents, r.keeper) for r in runs.merged().collect()} == {1: (5, 9), 0: (4, 8)}


def test_no_lines_at_all(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.without_repeated_lines(empty).collect() == []


def vectors():
    rng = np.random.default_rng(2)
    matrix = rng.integers(-40, 60, (700, 6))
    matrix[50:250] = matrix[50]
    matrix[300] = 0
    rows = [(i, int(i % 7 % 3), v.tolist()) for i, v in enumerate(matrix)]
    return rows, [*rows, (900, None, [1] * 6), (901, 1, None), (902, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6)]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rows, given = vectors()
    matrix = np.array([r[2] for r in rows])
    expected = []
    for i in range(0, 700, 25):
        scores = (matrix @ matrix[i]).tolist()
        order = sorted((j for j in range(700) if j != i), key=lambda j: (-scores[j], j))
        for p in [j for j in order if rows[j][1] == rows[i][1]][:5]:
            near = [j for j in order if rows[j][1] != rows[i][1] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            expected += [(i, p, rank, j, scores[p], scores[j]) for rank, j in enumerate(near, 1)]
    table = spark.createDataFrame(given, "vec_id long, label int, vector array<long>")
    found = hard_negatives.hard_negatives(table.where("vec_id % 25 = 0"), table).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and any(e[4] == 0 for e in expected)
    assert hard_negatives.hard_negatives(table.limit(0), table).collect() == []


def collocated(rows, longest, least, most_common):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    around = defaultdict(int)
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                around[lang, words[i:i + n]] = max(around[lang, words[i:i + n]], a)
    ranked = defaultdict(list)
    for (lang, words), a in candidates.items():
        if not around[lang, words] or 100 * around[lang, words] < 50 * a:
            score, k = min((10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, found in ranked.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most_common], 1)}


@pytest.mark.parametrize(("bits", "longest"), [(64, 3), (7, 3), (64, 4)])
def test_collocations_equal_brute_force(spark, bits, longest):
    rng = random.Random(9)
    word = lambda: rng.choice(["New", "york", "city", "of", "the", "ärger", "Ärger", "\U0001f600", "a-b", "x" * 300])
    rows = [(rng.choice(["en", "de", None]), "".join(word() + rng.choice([" ", "  ", "\t", " ", ", ", ".\n"]) for _ in range(rng.randrange(60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("fr", " .,"), (None, "one"), ("en", "new york " * 3000)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert {tuple(r) for r in phrases.collocations(documents, longest, 4, 30, bits).collect()} == collocated(rows, longest, 4, 30)


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
