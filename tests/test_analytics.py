"""Profiles, cohorts, scores and order figures with answers worked out by hand."""

import datetime as dt
from collections import Counter
from itertools import product

import pytest

from ledgerline.plans import analytics as A
from ledgerline.plans.silver import build_silver
from ledgerline.plans.warehouse import quality_check_run, report_refresh

D = dt.date


@pytest.fixture(scope="module")
def sales(spark):
    """A repeated line, an order over two months and customers, an undated order, one shipped too early, one without number."""
    late = ("O1", "A", 5, D(2023, 1, 30), D(2023, 2, 2), D(2023, 2, 1), 10.0, 1)
    rows = [late, late, ("O1", "B", 4, D(2023, 2, 1), D(2023, 2, 9), None, None, None), ("O2", "A", None, None, D(2023, 3, 1), D(2023, 3, 2), None, None),
            ("O3", "B", 4, D(2023, 2, 10), D(2023, 2, 8), D(2023, 2, 20), 30.0, 3), (None, "A", 6, D(2023, 2, 11), None, None, 5.0, 1), ("O4", None, 6, D(2023, 2, 12), None, None, 60.0, 2)]
    return spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales double, sls_quantity int")


def rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


JANUARY, FEBRUARY = D(2023, 1, 1), D(2023, 2, 1)
OVER_GOLD = {
    "customer_report": [(11, "AC1", "Ann Lee", "France", 2, 6100, 4, D(2023, 1, 5), D(2024, 3, 9), 14, 10, 3050, "VIP"),
                        (12, "AC2", "Bo ", None, 1, 3000, 1, D(2024, 2, 1), D(2024, 2, 1), 0, 11, 3000, "New")],
    "product_report": [("P1", "Bike", "Bikes", 100, 2, 2, 9000, 3, D(2023, 1, 5), D(2024, 2, 1), 13, 3000, "100-500"),
                       ("P2", "Bell", None, 500, 1, 1, 20, 2, D(2023, 1, 5), D(2023, 1, 5), 0, 10, "100-500")],
    "cohort_retention": [(JANUARY, 0, 1, 1), (JANUARY, 14, 1, 1), (D(2024, 2, 1), 0, 1, 1)],
    "new_customers_by_month": [(JANUARY, 1, 1), (D(2024, 2, 1), 1, 2)],
    "rfm_scores": [(11, 298, 2, 6100, 3, 3, 3), (12, 335, 1, 3000, 1, 1, 1)],
    "category_yearly_growth": [("Bikes", 2023, 6000, None, None), ("Bikes", 2024, 3000, 6000, -50), (None, 2023, 20, None, None), (None, 2024, 80, 20, 300)],
}
OVER_SALES = {
    "order_summary": [("O1", 4, D(2023, 1, 30), D(2023, 2, 9), 3, 20, 2, 10), ("O2", None, None, D(2023, 3, 1), 1, None, None, None),
                      ("O3", 4, D(2023, 2, 10), D(2023, 2, 8), 1, 30, 3, -2), ("O4", 6, D(2023, 2, 12), None, 1, 60, 2, None)],
    "shipping_performance": [(JANUARY, 2, 3, 3, 2), (FEBRUARY, 2, 3, 8, 0)],
    "order_basket_size": [(JANUARY, 2, 1), (None, 1, 1), (FEBRUARY, 1, 1), (FEBRUARY, 0, 1)],
    "account_concentration": [(JANUARY, 20, 1, 5, 1, 1), (FEBRUARY, 95, 2, 6, round(65 / 95, 9), 1)],
}


@pytest.mark.parametrize("name", OVER_SALES)
def test_figures_of_sales_lines(sales, name):
    assert rows(getattr(A, name)(sales)) == Counter(OVER_SALES[name])


def test_order_value_counts_orders_and_not_lines(sales):
    assert rows(A.order_value_by_month(A.order_summary(sales))) == Counter([(JANUARY, 1, 20, 20), (FEBRUARY, 2, 90, 45)])


def test_lines_meet_the_version_of_their_day(spark, sales):
    """A version's last day counts; a line before the first version, undated or without product has none."""
    versions = spark.createDataFrame([("A", 1, "Old", 5.0, D(2022, 1, 1), D(2023, 1, 30)), ("A", 2, "New", 6.0, D(2023, 1, 31), None), ("B", 3, "Bee", 7.0, D(2023, 2, 5), None)],
                                     "prd_key string, prd_id long, prd_nm string, prd_cost double, prd_start_date date, prd_end_date date")
    found = A.fact_sales_as_of(sales, versions).select("order_number", "product_number", "prd_id", "prd_nm", "prd_cost")
    assert rows(found) == Counter([("O1", "A", 1, "Old", 5), ("O1", "A", 1, "Old", 5), ("O1", "B", None, None, None), ("O2", "A", None, None, None),
                                   ("O3", "B", 3, "Bee", 7), (None, "A", 2, "New", 6), ("O4", None, None, None, None)])
