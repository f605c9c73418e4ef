"""Approximate and model-based queries against exact answers, brute force and held-out data."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.functions import cleanse as C
from ledgerline.plans import exploration as X
from ledgerline.sources.tables import read_bronze
from ledgerline.plans.silver import build_silver
from tests.conftest import duck


def _python_date(v):
    s = str(v)
    if v is None or len(s) != 8 or v < 0:
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(19000101, 20991231), st.integers(-99999999, 999999999), st.none()),
                min_size=1, max_size=40))
def test_int_dates_match_the_calendar(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.d for r in df.select("i", C.int_to_date("v").alias("d")).collect()}
    assert got == {i: _python_date(v) for i, v in enumerate(values)}


def test_approximate_queries_on_the_tables(spark, sf_odd):
    con = duck(sf_odd)
    rows = catalog.approx_monthly_customers(spark, sf_odd).collect()
    lines = build_silver(read_bronze(spark, sf_odd)).sales.select("sls_ord_num", "sls_order_dt", "sls_cust_id", "sls_sales").collect()
    buyers, orders = defaultdict(set), defaultdict(list)
    for r in lines:
        if r.sls_order_dt and r.sls_cust_id is not None:
            buyers[r.sls_order_dt.replace(day=1)].add(r.sls_cust_id)
        if r.sls_ord_num is not None and r.sls_sales is not None:
            orders[r.sls_ord_num].append(r.sls_sales)
    exact = {month: len(ids) for month, ids in buyers.items()}
    assert {r.order_month for r in rows} == set(exact)
    assert all(abs(r.approx_customers - exact[r.order_month]) <= 0.05 * exact[r.order_month] for r in rows)

    values = sorted(map(sum, orders.values()))
    n = len(values)
    for r in catalog.approx_order_value_quantiles(spark, sf_odd).collect():
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        assert below - 0.01 * n <= r.quantile * n <= at_most + 0.01 * n

    counts = dict(con.execute("SELECT sls_prd_key, count(*) FROM crm_sales_details "
                              "WHERE sls_prd_key IS NOT NULL GROUP BY 1").fetchall())
    lines = con.execute("SELECT count(*) FROM crm_sales_details").fetchall()[0][0]
    got = {r.sls_prd_key: r.approx_lines for r in catalog.approx_top_products(spark, sf_odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.002 * lines} <= set(got)
    assert all(counts[k] >= 0.001 * lines and abs(counts[k] - c) <= 0.0005 * lines for k, c in got.items())


def test_sample_keeps_about_one_percent_of_every_category(spark, sf_odd):
    sample = Counter(r.category for r in catalog.sales_sample_by_category(spark, sf_odd).collect())
    lines = catalog.gold_from(spark, sf_odd).lines(product_cols=["category"])
    strata = {r.category: r["count"] for r in lines.groupBy("category").count().collect()}
    assert set(sample) <= set(strata)
    for cat, m in strata.items():
        assert abs(sample.get(cat, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 3


def test_forecast_beats_same_month_last_year_on_held_out_year(spark, data_root):
    gold = catalog.gold_from(spark, f"{data_root}/sf0.01")
    fc = {(r.category, r.order_month): r.forecast_sales
          for r in X.monthly_sales_forecast(gold, "2024-01-01").collect()}
    monthly = X.monthly_category_sales(gold)
    actual = {(r.category, r.month): r.sales for r in monthly.where(F.year("month") == 2024).collect()}
    last = {(r.category, r.month.replace(year=2024)): r.sales
            for r in monthly.where(F.year("month") == 2023).collect()}
    keys = [k for k in actual if k in fc and k in last and actual[k]]
    assert len(keys) >= 12
    mape = sum(abs(fc[k] - actual[k]) / actual[k] for k in keys) / len(keys)
    naive = sum(abs(last[k] - actual[k]) / actual[k] for k in keys) / len(keys)
    assert mape < naive
    total_f, total_a = sum(fc[k] for k in keys), sum(actual[k] for k in keys)
    assert abs(total_f - total_a) <= 0.1 * total_a


def test_clusters_recover_well_separated_groups(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    rnd = random.Random(4)
    centres = [(0.0, 0.0, 0.0), (10.0, 0.0, 5.0), (0.0, 10.0, -5.0)]
    rows = [(g, *(c + rnd.gauss(0, 0.5) for c in centres[g])) for g in range(3) for _ in range(100)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double")
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="f").transform(df)
    out = KMeans(k=3, seed=7, featuresCol="f", predictionCol="cluster").fit(vec).transform(vec)
    pairs = Counter((r.g, r.cluster) for r in out.collect())
    assert len(pairs) == 3 and all(v == 100 for v in pairs.values())


def test_customer_clusters_cover_every_customer_once(spark, sf_small):
    rows = catalog.customer_clusters(spark, sf_small).collect()
    ids = [r.customer_id for r in rows]
    lines = catalog.gold_from(spark, sf_small).lines(customer_cols=["customer_id"])
    expected = lines.where("order_date IS NOT NULL AND customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert len(ids) == len(set(ids)) == expected
    assert {r.cluster for r in rows} <= set(range(4))


def test_customer_clusters_read_stored_figures_and_not_the_sales_again(spark, sf_small):
    files = catalog.customer_clusters(spark, sf_small).inputFiles()
    assert files and not any("crm_sales_details" in f for f in files)
