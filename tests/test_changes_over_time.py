"""Differences between deliveries, open orders and distinct customers against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

from ledgerline.catalog import silver_sales
from ledgerline.plans.audience import add_days, customers_between, rolling_customers
from ledgerline.plans.open_orders import open_orders_by_day
from ledgerline.sources.difference import apply_difference, delivery_difference
from ledgerline.sources.tables import read_table
from tests.helpers import spark_bag

ROW = "number string, product string, ship int, due int, amount double"
SALES = "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_sales double"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_added_removed_and_corrected_rows(spark):
    same = [("A", "p", 1, 1, 1.0)] * 2 + [(None, None, None, None, None)]
    before = [*same, ("B", "p", 5, None, 1.0), ("C", "p", 1, 1, 1.0), ("D", "p", 1, 1, 1.0), ("D", "p", 1, 1, 1.0), (None, "p", 1, 1, 1.0), ("E ", "p", 1, 1, 1.0)]
    after = [*same, ("B", "p", None, 5, 1.0), ("D", "p", 1, 1, 1.0), (None, "p", 2, 1, 1.0), ("E", "p", 1, 1, 1.0), *[("F", "p", 1, 1, None)] * 3]
    found = delivery_difference(spark.createDataFrame(before, ROW), spark.createDataFrame(after, ROW), ["number", "product"])
    assert Counter(map(tuple, found.collect())) == Counter([
        ("B", "p", 5, None, 1.0, "old value", 1), ("B", "p", None, 5, 1.0, "new value", 1), ("C", "p", 1, 1, 1.0, "removed", 1),
        ("D", "p", 1, 1, 1.0, "removed", 1), (None, "p", 1, 1, 1.0, "removed", 1), (None, "p", 2, 1, 1.0, "added", 1),
        ("E ", "p", 1, 1, 1.0, "removed", 1), ("E", "p", 1, 1, 1.0, "added", 1), ("F", "p", 1, 1, None, "added", 3)])


def test_a_difference_leads_from_one_delivery_to_the_other(spark, sf_odd):
    sales = read_table(spark, sf_odd, "crm_sales_details")
    before, after = sales.where("sls_order_dt % 7 != 0 OR sls_order_dt IS NULL"), sales.where("sls_quantity > 1 OR sls_price IS NULL").union(sales.limit(50))
    found = delivery_difference(before, after, ["sls_ord_num", "sls_prd_key"])
    assert spark_bag(apply_difference(before, found)) == spark_bag(after)
    assert delivery_difference(after, after, ["sls_ord_num"]).isEmpty()


def test_open_orders_equal_a_count_for_each_day(spark):
    rng, rows = random.Random(4), []
    for i in range(300):
        start = rng.choice([None, *range(3, 60)])
        ship = None if rng.random() < 0.1 else day((start or 0) + rng.choice([-2, 0, 1, 2, 3, 10, 5000]))
        rows.append((rng.choice([None, *"abcdefghij"]), i, None if start is None else day(start), ship, rng.choice([None, 0.1, 2.5, -3.0])))
    rows += [rows[0], ("late", 1, dt.date(2099, 12, 31), dt.date(2100, 1, 5), 1.0)]
    used = [r for r in rows if r[2] and r[3] and r[3] > r[2]]
    expected, today = [], min(r[2] for r in used)
    while today < dt.date(2024, 4, 1):
        now = [r for r in used if r[2] <= today < r[3]]
        expected.append((today, len({r[0] for r in now} - {None}), len(now), round(sum(r[4] or 0 for r in now), 6)))
        today += dt.timedelta(1)
    found = open_orders_by_day(spark.createDataFrame(rows, SALES), "2024-04-01").collect()
    assert sorted(map(tuple, found)) == expected
    assert open_orders_by_day(spark.createDataFrame([], SALES)).collect() == []


def test_distinct_customers_of_any_period(spark, sf_small, tmp_path):
    table, sales = str(tmp_path / "days"), silver_sales(spark, sf_small)
    # Days come in two parts, and some lines twice.
    for part in ("sls_order_dt < '2020-06-01'", "sls_order_dt >= '2020-05-01'"):
        add_days(sales.where(part), table)
    buyers = defaultdict(set)
    for r in sales.where("sls_cust_id IS NOT NULL AND sls_order_dt < '2025-01-01'").select("sls_order_dt", "sls_cust_id").distinct().collect():
        buyers[r[0]].add(r[1])
    exact = lambda last, n: len(set().union(*(buyers.get(last - dt.timedelta(i), ()) for i in range(n))))
    found = rolling_customers(spark, table).collect()
    assert [r.day for r in found] == [min(buyers) + dt.timedelta(i) for i in range((dt.date(2025, 1, 1) - min(buyers)).days)]
    for r in found:
        for n in (30, 365):
            assert abs(r[f"customers_{n}_days"] - exact(r.day, n)) <= 0.05 * exact(r.day, n)
    assert abs(customers_between(spark, table, "2018-03-05", "2022-01-01") - exact(dt.date(2022, 1, 1), 1399)) <= 0.05 * exact(dt.date(2022, 1, 1), 1399)
    assert customers_between(spark, table, "1999-01-01", "1999-02-01") == 0


def test_a_difference_joins_no_whole_deliveries(spark):
    table = spark.createDataFrame([], ROW)
    plan = delivery_difference(table, table.limit(1), ["number", "product"])._jdf.queryExecution().analyzed().toString()
    assert "Join" not in plan
