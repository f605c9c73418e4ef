"""Named jobs over a folder of bronze tables.

Every function here takes ``(spark, base_dir)``: ``base_dir`` holds the six
raw tables as ``<name>.parquet``.  It reads them, builds the layers it needs
in one lazy plan and returns the result DataFrame, so the caller decides
whether to collect, write or explain it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.calendar import DEFAULT_AS_OF
from ledgerline.plans import analytics as A
from ledgerline.plans import audience
from ledgerline.plans import exploration as X
from ledgerline.plans import quality as Q
from ledgerline.plans import reports as R
from ledgerline.plans import warehouse as W
from ledgerline.plans import recommendations, release, retention
from ledgerline.plans.open_orders import open_orders_by_day as open_by_day
from ledgerline.session import work_root
from ledgerline.plans import silver as S
from ledgerline.plans.gold import Gold, build_gold
from ledgerline.sources.tables import read_bronze, read_table


def silver_from(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> S.Silver:
    return S.build_silver(read_bronze(spark, base_dir), as_of)


def gold_from(spark: SparkSession, base_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> Gold:
    bronze = read_bronze(spark, base_dir)
    return build_gold(S.build_silver(bronze, as_of), bronze)

# --- silver ---------------------------------------------------------------------


def silver_customers(spark, base_dir):
    return S.silver_customers(read_table(spark, base_dir, "crm_cust_info"))


def silver_products(spark, base_dir, as_of=DEFAULT_AS_OF):
    return S.silver_products(read_table(spark, base_dir, "crm_prd_info"), as_of)


def silver_sales(spark, base_dir, as_of=DEFAULT_AS_OF, literal=False):
    return S.silver_sales(read_table(spark, base_dir, "crm_sales_details"), as_of, literal)


def silver_demographics(spark, base_dir, as_of=DEFAULT_AS_OF, literal=False):
    return S.silver_demographics(read_table(spark, base_dir, "erp_cust_az12"), as_of, literal)


def silver_locations(spark, base_dir, as_of=DEFAULT_AS_OF):
    return S.silver_locations(read_table(spark, base_dir, "erp_loc_a101"), as_of)


def silver_categories(spark, base_dir, as_of=DEFAULT_AS_OF):
    return S.silver_categories(read_table(spark, base_dir, "erp_px_cat_g1v2"), as_of)

# --- gold -----------------------------------------------------------------------


def dim_customers(spark, base_dir, as_of=DEFAULT_AS_OF):
    return gold_from(spark, base_dir, as_of).customers


def dim_products(spark, base_dir, as_of=DEFAULT_AS_OF):
    return gold_from(spark, base_dir, as_of).products


def fact_sales(spark, base_dir, as_of=DEFAULT_AS_OF):
    return gold_from(spark, base_dir, as_of).fact

# --- reports --------------------------------------------------------------------


def _report(fn):
    def run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
        return fn(gold_from(spark, base_dir, as_of))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


key_metrics = _report(R.key_metrics)
customers_by_country = _report(R.customers_by_country)
customers_by_gender = _report(R.customers_by_gender)
products_by_category = _report(R.products_by_category)
revenue_by_category = _report(R.revenue_by_category)
revenue_by_customer = _report(R.revenue_by_customer)
items_by_country = _report(R.items_by_country)
sold_line_count = _report(R.sold_line_count)
top_products = _report(R.top_products)
bottom_products = _report(R.bottom_products)
ranked_products = _report(R.ranked_products)
ranked_customers = _report(R.ranked_customers)
monthly_trend = _report(R.monthly_trend)
running_sales = _report(R.running_sales)
product_performance = _report(R.product_performance)
category_share = _report(R.category_share)
cost_segments = _report(R.cost_segments)
customer_segments = _report(R.customer_segments)
customer_lifespan = _report(R.customer_lifespan)

# --- data-quality checks and profiles ---------------------------------------------


def check_customer_keys(spark, base_dir):
    return Q.check_key(silver_customers(spark, base_dir), "cust_id")


def check_product_ids(spark, base_dir):
    return Q.check_key(silver_products(spark, base_dir), "prd_id")


def check_customer_padding(spark, base_dir):
    return Q.check_padding(silver_customers(spark, base_dir),
                           ["cust_firstname", "cust_lastname", "cust_marital_status", "cust_gndr"])


def check_product_padding(spark, base_dir):
    return Q.check_padding(silver_products(spark, base_dir), ["prd_nm", "prd_line"],
                           keep=["prd_id", "prd_key", "prd_nm", "prd_line"])


def check_category_padding(spark, base_dir):
    return Q.check_padding(read_table(spark, base_dir, "erp_px_cat_g1v2"),
                           ["cat", "subcat", "maintenace"])


def profile_code_values(spark, base_dir):
    return Q.profile_code_values(silver_customers(spark, base_dir), silver_products(spark, base_dir),
                                 read_table(spark, base_dir, "erp_px_cat_g1v2"))


def check_product_cost(spark, base_dir):
    return Q.check_product_cost(silver_products(spark, base_dir))


def check_product_dates(spark, base_dir):
    return Q.check_product_dates(silver_products(spark, base_dir))


def check_zero_dates(spark, base_dir):
    return Q.check_zero_dates(read_table(spark, base_dir, "crm_sales_details"))


def profile_next_start(spark, base_dir):
    return Q.profile_next_start(read_table(spark, base_dir, "crm_prd_info"))


def profile_gender_mapping(spark, base_dir):
    return Q.profile_gender_mapping(read_table(spark, base_dir, "erp_cust_az12"))


def check_int_dates(spark, base_dir):
    return Q.check_int_dates(read_table(spark, base_dir, "crm_sales_details"))


def check_ship_after_order(spark, base_dir, as_of=DEFAULT_AS_OF):
    return Q.check_ship_after_order(silver_sales(spark, base_dir, as_of))


def check_birthdates(spark, base_dir, as_of=DEFAULT_AS_OF):
    return Q.check_birthdates(read_table(spark, base_dir, "erp_cust_az12"), as_of)


def check_measures(spark, base_dir):
    return Q.check_measures(read_table(spark, base_dir, "crm_sales_details"))


def check_erp_duplicate_ids(spark, base_dir, as_of=DEFAULT_AS_OF):
    return Q.check_erp_duplicate_ids(silver_demographics(spark, base_dir, as_of),
                                     silver_locations(spark, base_dir, as_of))


def check_orphan_sales(spark, base_dir, as_of=DEFAULT_AS_OF):
    gold = gold_from(spark, base_dir, as_of)
    return Q.check_orphan_sales(gold.sales, gold.customers_with("customer_id"), gold.products_with("product_number"))


def check_unmatched_customers(spark, base_dir, as_of=DEFAULT_AS_OF):
    return Q.check_unmatched_customers(silver_customers(spark, base_dir),
                                       silver_demographics(spark, base_dir, as_of),
                                       silver_locations(spark, base_dir, as_of))

# --- analytics ------------------------------------------------------------------


def customer_report(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.customer_report(gold_from(spark, base_dir, as_of), as_of)


def product_report(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.product_report(gold_from(spark, base_dir, as_of))


def order_summary(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.order_summary(silver_sales(spark, base_dir, as_of))


def order_value_by_month(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.order_value_by_month(order_summary(spark, base_dir, as_of))


def cohort_retention(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.cohort_retention(gold_from(spark, base_dir, as_of))


def new_customers_by_month(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.new_customers_by_month(gold_from(spark, base_dir, as_of))


def rfm_scores(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.rfm_scores(gold_from(spark, base_dir, as_of), as_of)


def category_yearly_growth(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.category_yearly_growth(gold_from(spark, base_dir, as_of))


def shipping_performance(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.shipping_performance(silver_sales(spark, base_dir, as_of))


def account_concentration(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.account_concentration(silver_sales(spark, base_dir, as_of))


def order_basket_size(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.order_basket_size(silver_sales(spark, base_dir, as_of))


def sales_cube(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.sales_cube(gold_from(spark, base_dir, as_of))


def fact_sales_as_of(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.fact_sales_as_of(silver_sales(spark, base_dir, as_of), silver_products(spark, base_dir, as_of))


def product_margin(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.product_margin(silver_sales(spark, base_dir, as_of), silver_products(spark, base_dir, as_of))


def product_price_changes(spark, base_dir):
    return A.product_price_changes(read_table(spark, base_dir, "crm_prd_info"))


def sales_reconciliation(spark, base_dir, as_of=DEFAULT_AS_OF):
    return A.sales_reconciliation(read_table(spark, base_dir, "crm_sales_details"), gold_from(spark, base_dir, as_of))


def late_order_arrivals(spark, base_dir):
    return A.late_order_arrivals(read_table(spark, base_dir, "crm_sales_details"))

# --- approximate, sampled and model-based analytics -------------------------------


def approx_monthly_customers(spark, base_dir, as_of=DEFAULT_AS_OF):
    return X.approx_monthly_customers(silver_sales(spark, base_dir, as_of))


def approx_order_value_quantiles(spark, base_dir, as_of=DEFAULT_AS_OF):
    return X.approx_order_value_quantiles(order_summary(spark, base_dir, as_of))


def approx_top_products(spark, base_dir):
    return X.approx_top_products(read_table(spark, base_dir, "crm_sales_details"))


def sales_sample_by_category(spark, base_dir, as_of=DEFAULT_AS_OF):
    return X.sales_sample_by_category(gold_from(spark, base_dir, as_of))


def sales_trend_fit(spark, base_dir, as_of=DEFAULT_AS_OF):
    return X.sales_trend_fit(gold_from(spark, base_dir, as_of))


def monthly_sales_forecast(spark, base_dir, as_of=DEFAULT_AS_OF):
    return X.monthly_sales_forecast(gold_from(spark, base_dir, as_of), as_of)


def customer_clusters(spark, base_dir, as_of=DEFAULT_AS_OF):
    return X.customer_clusters(gold_from(spark, base_dir, as_of), as_of=as_of)


def frequent_product_sets(spark, base_dir):
    return X.frequent_product_sets(read_table(spark, base_dir, "crm_sales_details"))


def product_association_rules(spark, base_dir):
    return X.product_association_rules(read_table(spark, base_dir, "crm_sales_details"))

# --- load jobs --------------------------------------------------------------------


def load_silver(spark, base_dir, as_of=DEFAULT_AS_OF, root=None):
    """Rebuild silver from the bronze tables in ``base_dir`` into a warehouse at ``root``."""
    return W.load_silver(spark, read_bronze(spark, base_dir), root or work_root(spark, "warehouse"), as_of)


def publish_gold(spark, base_dir, as_of=DEFAULT_AS_OF, root=None):
    return W.publish_gold(spark, silver_from(spark, base_dir, as_of), root or work_root(spark, "warehouse"))


def report_refresh(spark, base_dir, as_of=DEFAULT_AS_OF, root=None):
    return W.report_refresh(spark, silver_from(spark, base_dir, as_of), root or work_root(spark, "warehouse"))


def quality_check_run(spark, base_dir, as_of=DEFAULT_AS_OF, root=None):
    return W.quality_check_run(spark, read_bronze(spark, base_dir), root or work_root(spark, "warehouse"), as_of)


def open_orders_by_day(spark, base_dir, as_of=DEFAULT_AS_OF):
    return open_by_day(silver_sales(spark, base_dir, as_of), as_of)


def rolling_active_customers(spark, base_dir, as_of=DEFAULT_AS_OF, table=None):
    """Distinct customers of the last 30 and 365 days, for each day, from sketches stored in ``table``."""
    table = table or f"{work_root(spark, 'audience')}/{uuid.uuid4().hex}"
    audience.add_days(silver_sales(spark, base_dir, as_of), table, as_of)
    return audience.rolling_customers(spark, table, as_of=as_of)


def anonymous_sales_release(spark, base_dir, as_of=DEFAULT_AS_OF, table=None, key=None):
    """Sales lines without personal data, written to ``table``; ``key`` is the path of the secret key, drawn on first use."""
    table = table or f"{work_root(spark, 'releases')}/{uuid.uuid4().hex}"
    secret = release.release_key(spark, key or work_root(spark, "release-key"))
    lines = release.anonymous_sales(gold_from(spark, base_dir, as_of), secret)
    lines.write.parquet(table)
    return spark.read.schema(lines.schema).parquet(table)


def customer_return_probability(spark, base_dir, as_of=DEFAULT_AS_OF):
    return retention.return_probability(silver_sales(spark, base_dir, as_of), as_of)


def product_recommendations(spark, base_dir, as_of=DEFAULT_AS_OF):
    return recommendations.recommended_products(
        recommendations.customer_purchases(silver_sales(spark, base_dir, as_of), silver_products(spark, base_dir, as_of)))
