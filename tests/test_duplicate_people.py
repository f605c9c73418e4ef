"""People recorded twice, against a comparison of all pairs."""

import datetime as dt
import random
import re

from ledgerline.plans.duplicate_people import _least_linked, duplicate_people, similar_pairs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng, rows = random.Random(8), []
    for i in range(160):
        first, last = ("".join(rng.choice("abÄ") for _ in range(rng.randrange(1, 6))) for _ in range(2))
        rows.append((i + 1, first.upper() if i % 3 else first, last, dt.date(1980, 1, 1 + i % 3)))
    rows += [(500, None, "a", dt.date(1980, 1, 1)), (501, "a", "a", None), (502, "a", "a", None), (503, "x" * 40, "y", dt.date(1980, 1, 1)), (504, "x" * 39, "zy", dt.date(1980, 1, 1)), rows[0]]
    kept = {r[0]: r[0] for r in rows}
    matched = set()
    usable = [(i, f"{f} {l}".lower(), b) for i, f, l, b in set(rows) if f and b]
    for n, (i, a, x) in enumerate(usable):
        for j, b, y in usable[:n]:
            if x == y and distance(a, b) <= 2:
                matched |= {i, j}
                old, new = max(kept[i], kept[j]), min(kept[i], kept[j])
                kept = {k: new if v == old else v for k, v in kept.items()}
    records = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, birthday date")
    assert sorted(map(tuple, duplicate_people(records).collect())) == sorted((i, kept[i]) for i in matched) and {503, 504} <= matched
    assert duplicate_people(records.limit(0)).collect() == []


def test_long_chains_lead_to_their_least_id(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 60), (55, 60)]
    found = {r.id: r.least for r in _least_linked(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, 50: 50, 55: 50, 60: 50}


def test_forms_travel_without_the_names(spark):
    names = spark.createDataFrame([(1, "ann smith", "1970-01-01"), (2, "an smth", "1970-01-01"), (3, "ann smith", "1970-01-02")], "id long, name string, birthday string")
    pairs = similar_pairs(names)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]
    made = re.findall(r"Generate explode.*, (\[[^]]*\]), false, \[form#", pairs._jdf.queryExecution().executedPlan().toString())
    assert made and all(re.fullmatch(r"\[id#\d+L?\]", kept) for kept in made)
