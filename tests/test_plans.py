"""Plan shape: no Python evaluation or cartesian products in the batch queries,
filters and column pruning reach the Parquet scan, and no window runs over
unaggregated rows in a single partition."""

import re

import pytest

from ledgerline import catalog


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["fact_sales", "key_metrics", "revenue_by_category", "monthly_trend", "product_performance",
           "customer_report", "rfm_scores", "sales_cube", "fact_sales_as_of", "check_orphan_sales",
           "cohort_retention", "dim_customers"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, sf_small, name):
    p = plan(getattr(catalog, name)(spark, sf_small))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scan_is_pruned_and_filtered(spark, sf_small):
    df = catalog.check_zero_dates(spark, sf_small)
    p = plan(df)
    assert re.search(r"ReadSchema: struct<sls_ord_num:string,sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>", p)
    assert "PushedFilters: [Or(Or(EqualTo(sls_order_dt,0)" in p


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "rfm_scores", "category_share",
                                  "new_customers_by_month"])
def test_single_partition_only_over_aggregated_rows(spark, sf_small, name):
    """Every single-partition exchange sits directly on an aggregate, never on raw rows."""
    lines = plan(getattr(catalog, name)(spark, sf_small)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1], "\n".join(lines[i:i + 3])


def test_open_orders_take_one_pass_over_the_spans_of_orders(spark, sf_small):
    windows = re.findall(r"\bWindow \[.*", plan(catalog.open_orders_by_day(spark, sf_small)))
    assert len([w for w in windows if "sls_ord_num" in w]) == 1


def test_fitted_return_probabilities_read_a_stored_history(spark, sf_small):
    assert "sls_ord_num" not in plan(catalog.customer_return_probability(spark, sf_small))


def test_product_report_keeps_no_copies_of_lines(spark, sf_small):
    """Several distinct counts in one aggregate would copy each line per count."""
    assert "Expand" not in plan(catalog.product_report(spark, sf_small))
