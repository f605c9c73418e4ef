"""Operators checked against brute-force answers on built rows."""

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from ledgerline.operators.forecast import linear_trend, seasonal_forecast
from ledgerline.operators.itemsets import association_rules, baskets, frequent_itemsets
from ledgerline.operators.keys import count_beyond, dense_key
from ledgerline.functions import cleanse as C
from ledgerline.operators.skew import left_join_salted, salt_counts
from ledgerline.plans.exploration import approx_top_products


def test_dense_key_matches_global_row_number(spark):
    rnd = random.Random(3)
    # Repeated ids, NULL ids and a hot id holding a third of the rows.
    ids = [rnd.randint(0, 500) for _ in range(2000)] + [None] * 30 + [77] * 1000
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id long, n long").repartition(5)
    for ranges in (1, 3, 16):
        got = dense_key(df, "id", "k", ranges=ranges).collect()
        keys = sorted(r.k for r in got)
        assert keys == list(range(1, len(ids) + 1))
        # Ascending id with NULL last; equal ids take consecutive numbers.
        by_key = [r.id for r in sorted(got, key=lambda r: r.k)]
        assert by_key == sorted(ids, key=lambda v: (v is None, v if v is not None else 0))


def test_count_beyond_matches_brute_force(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([None, rnd.randint(0, 50), rnd.random() * 10]) for _ in range(800)]
    vals = [float(v) if v is not None else None for v in vals]
    df = spark.createDataFrame([(n, v) for n, v in enumerate(vals)], "n long, v double").repartition(4)
    non_null = [v for v in vals if v is not None]
    for desc in (False, True):
        got = {r.n: (r.c, r.t) for r in count_beyond(df, [("v", "c", desc), ("n", "c2", not desc)],
                                                      total="t", ranges=7).collect()}
        for n, v in enumerate(vals):
            if v is None:
                continue
            expect = sum(1 for w in non_null if (w > v if desc else w < v))
            assert got[n] == (expect, len(vals))


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    keys = [f"hot{i}" for i in range(5)]
    rows = [rnd.choice(keys) if rnd.random() < 0.3 else f"k{rnd.randint(0, 3000)}" for _ in range(40000)]
    rows += [None] * 500
    df = spark.createDataFrame([(k,) for k in rows], "sls_prd_key string").repartition(6)
    n, share, err = len(rows), 0.002, 0.0004
    got = {r.sls_prd_key: r.approx_lines for r in approx_top_products(df, share, err).collect()}
    true = Counter(k for k in rows if k is not None)
    assert {k for k, c in true.items() if c >= share * n} <= set(got)
    assert all(true[k] >= (share - err) * n for k in got)
    assert all(abs(true[k] - c) <= err * n for k, c in got.items())


def test_itemsets_and_rules_match_brute_force(spark):
    rnd = random.Random(7)
    lines = []
    for order in range(600):
        for _ in range(rnd.randint(1, 5)):
            lines.append((f"SO{order}", rnd.choice([f"P{i}" for i in range(12)] + [None])))
    lines += [(None, "P1"), ("SO1", "P1")]  # a line without an order and a repeated line
    df = spark.createDataFrame(lines, "o string, p string")
    orders = {}
    for o, p in lines:
        if o is not None:
            orders.setdefault(o, set())
            if p is not None:
                orders[o].add(p)
    n = len(orders)
    counts = Counter()
    for items in orders.values():
        for k in (1, 2, 3):
            counts.update(itertools.combinations(sorted(items), k))
    b = baskets(df, "o", "p")
    got = {tuple(r["items"]): r.order_count for r in frequent_itemsets(b, 0.02).collect()}
    assert got == {k: v for k, v in counts.items() if v >= 0.02 * n}
    rules = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift)
             for r in association_rules(b, 0.01, 0.2).collect()}
    single = {k[0]: v for k, v in counts.items() if len(k) == 1}
    expect = {}
    for k, v in counts.items():
        if len(k) == 2 and v >= 0.01 * n:
            for a, c in (k, k[::-1]):
                conf = v / single[a]
                if conf >= 0.2:
                    expect[(a, c)] = (v / n, conf, conf / (single[c] / n))
    assert set(rules) == set(expect)
    for k, vals in expect.items():
        assert np.allclose(rules[k], vals)


def test_itemsets_split_orders_over_all_shuffle_partitions(spark):
    orders = baskets(spark.createDataFrame([(f"SO{i // 2}", f"P{i % 3}") for i in range(60)], "o string, p string"), "o", "p")
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for found in (frequent_itemsets(orders, 0.1), association_rules(orders, 0.1, 0.1)):
        assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == merging


def test_itemsets_are_fitted_on_cached_columns(spark, monkeypatch):
    orders = baskets(spark.createDataFrame([(f"SO{i // 2}", f"P{i % 3}") for i in range(60)], "o string, p string"), "o", "p")
    fitted, fit = [], FPGrowth.fit
    monkeypatch.setattr(FPGrowth, "fit", lambda self, rows: fitted.append((rows, rows.storageLevel.useMemory)) or fit(self, rows))
    assert frequent_itemsets(orders, 0.1).count() == 6
    assert association_rules(orders, 0.1, 0.1).count() == 6
    assert [cached for _, cached in fitted] == [True, True]
    assert not any(rows.storageLevel.useMemory for rows, _ in fitted)


def test_linear_trend_matches_numpy(spark):
    rnd = random.Random(2)
    rows = [(g, x, 100.0 + 3.5 * x + rnd.gauss(0, 5)) for g in ("a", None) for x in range(0, 40, 3)]
    rows += [("single", 5, 10.0)]
    df = spark.createDataFrame(rows, "g string, x int, y double")
    got = {r.g: r for r in linear_trend(df, "g", "x", "y").collect()}
    for g in ("a", None):
        xs = np.array([x for gg, x, _ in rows if gg == g], float)
        ys = np.array([y for gg, _, y in rows if gg == g])
        slope, icpt = np.polyfit(xs, ys, 1)
        assert got[g].months == len(xs)
        assert np.isclose(got[g].slope, slope) and np.isclose(got[g].intercept, icpt)
    assert got["single"].slope is None and got["single"].intercept is None


def test_seasonal_forecast_recovers_trend_and_season(spark):
    origin = dt.date(2015, 1, 1)
    season = [0, -5, 3, 8, -2, 0, 4, 1, -6, -3, 5, -5]  # sums to zero
    rows = []
    for i in range(48):
        m = dt.date(2015 + i // 12, i % 12 + 1, 1)
        rows.append(("c", m, 200.0 + 2.0 * i + season[i % 12]))
    rows.append(("c", dt.date(2099, 12, 1), 1e9))  # a placeholder date beyond the start is ignored
    df = spark.createDataFrame(rows, "cat string, month date, y double")
    got = sorted(seasonal_forecast(df, "cat", "month", "y", origin, dt.date(2019, 1, 1), 12).collect(),
                 key=lambda r: r.horizon)
    assert [r.forecast_month for r in got] == [dt.date(2019, m, 1) for m in range(1, 13)]
    for h, r in enumerate(got):
        i = 48 + h
        assert abs(r.forecast_sales - (200.0 + 2.0 * i + season[i % 12])) < 1e-6


def test_salted_join_equals_plain_join(spark):
    from ledgerline.operators.skew import hot_keys, left_join_salted, salt_counts
    rnd = random.Random(13)
    # One key holds a third of the left rows; NULL keys, repeated rows and keys missing on the right occur.
    left = [(i % 5000, rnd.choice([7] * 52 + list(range(100)) + [None, 999])) for i in range(6000)]
    right = [(k, f"r{k}") for k in range(100)] + [(7, "r7bis"), (None, "rnull")]
    L = spark.createDataFrame(left, "i long, k long")
    R_ = spark.createDataFrame(right, "rk long, v string")
    hot = hot_keys(L, ["k"], min_share=0.05, fraction=0.2)["k"]
    assert 7 in hot and len(hot) <= 20
    salts = salt_counts(hot, 16)
    assert salts[7] >= 5
    ls, rs, cond = left_join_salted(L, R_, "k", "rk", salts)
    salted = ls.join(rs, cond, "left").select("i", "k", "v")
    plain = L.join(R_, L.k == R_.rk, "left").select("i", "k", "v")
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
    per_salt = ls.where(F.col("k") == 7).groupBy("_lsalt").count().collect()
    assert len(per_salt) == salts[7]


def test_salted_join_takes_large_ids_and_keeps_lines_without_key(spark):
    big = 2**40
    lines = spark.createDataFrame([(i, big if i % 2 else None if i % 4 else 7) for i in range(40)], "line long, id long")
    people = spark.createDataFrame([(big, "a"), (big, "b"), (None, "c")], "person long, name string")
    for hot in ({}, {big: 0.5}):
        left, right, condition = left_join_salted(lines, people, "id", "person", salt_counts(hot, 8))
        got = Counter((r.line, r.name) for r in left.join(right, condition, "left").collect())
        assert got == Counter((i, n) for i in range(40) for n in ("ab" if i % 2 else [None]))


def test_quantity_beyond_int_range_is_null(spark):
    row = spark.createDataFrame([(1e15, 0, 1.0)], "s double, q int, p double").select(C.repaired_quantity("s", "q", "p").alias("q")).first()
    assert row.q is None


def test_a_group_without_totals_keeps_its_trend_row(spark):
    rows = [("a", 1, 5.0), ("a", 3, 9.0), ("a", 7, None), ("b", 1, None), (None, 2, 4.0)]
    got = {r.g: tuple(r)[1:] for r in linear_trend(spark.createDataFrame(rows, "g string, x int, y double"), "g", "x", "y").collect()}
    assert got == {"a": (2, 2.0, 3.0), "b": (0, None, None), None: (1, None, None)}
