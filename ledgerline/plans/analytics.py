"""Customer, product and order analytics over the warehouse.

Per-entity profiles aggregate with map-side combine; cohort, RFM and
acquisition figures reduce lines to one row per customer (or customer and
month) before any window, and global orderings use the range-partitioned
operators in :mod:`ledgerline.operators.keys` instead of a single-task
window.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import (DEFAULT_AS_OF, as_date, month_start,
                                           months_between_calendar)
from ledgerline.functions.cleanse import product_number
from ledgerline.operators.keys import count_beyond
from ledgerline.operators.skew import hot_keys, left_join_salted, salt_counts
from ledgerline.plans.gold import Gold
from ledgerline.plans.reports import cost_band, full_name, spending_segment
from ledgerline.session import work_root


def customer_report(gold: Gold, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One profile row per customer with dated sales.

    Line measures aggregate with fixed-width functions only (hash
    aggregation with map-side combine); the customer's number, name and
    country come from the dimension grouped by customer id, a table of one
    row per customer, and are joined to the measures afterwards.
    """
    as_of = as_date(as_of)
    lines = (gold.lines(customer_cols=["customer_id"])
             .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()))
    per = lines.groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    who = gold.customers_with("customer_id", "customer_number", "first_name", "last_name", "country").groupBy("customer_id").agg(
        F.max("customer_number").alias("customer_number"),
        F.max(F.struct("first_name", "last_name")).alias("_name"),
        F.max("country").alias("country"))
    last = F.col("last_order_date")
    recency = (F.lit(12) * (F.lit(as_of.year) - F.year(last)) + (F.lit(as_of.month) - F.month(last)))
    return (per.join(who, "customer_id")
            .withColumn("lifespan", months_between_calendar("first_order_date", "last_order_date"))
            .select("customer_id", "customer_number",
                    full_name("_name.first_name", "_name.last_name").alias("customer_name"),
                    "country", "total_orders", "total_sales", "total_quantity",
                    "first_order_date", "last_order_date", "lifespan",
                    recency.cast("int").alias("recency_months"),
                    F.try_divide(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
                    spending_segment().alias("segment")))


def product_report(gold: Gold) -> DataFrame:
    """One profile row per current product number with dated sales.

    As in :func:`customer_report`, line measures use fixed-width aggregates
    and the name, category and cost come from the dimension grouped by
    product number.  Orders and customers are counted in an aggregate each:
    two distinct counts in one would hold every line three times.
    """
    sold = F.col("order_date").isNotNull() & F.col("product_number").isNotNull()
    orders = gold.lines(product_cols=["product_number"]).where(sold).groupBy("product_number").agg(
        F.countDistinct("order_number").alias("total_orders"))
    per = gold.lines(customer_cols=["customer_key"], product_cols=["product_number"]).where(sold).groupBy("product_number").agg(
        F.countDistinct("customer_key").alias("total_customers"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    ).join(orders, "product_number")
    what = gold.products_with("product_number", "product_name", "category", "cost").groupBy("product_number").agg(
        F.max(F.struct("product_name", "category", "cost")).alias("_p"))
    qty = F.col("total_quantity")
    return per.join(what, "product_number").select(
        "product_number", F.col("_p.product_name").alias("product_name"),
        F.col("_p.category").alias("category"), F.col("_p.cost").alias("cost"),
        "total_orders", "total_customers", "total_sales", "total_quantity",
        "first_sale_date", "last_sale_date",
        months_between_calendar("first_sale_date", "last_sale_date").alias("lifespan"),
        F.when(qty != 0, F.try_divide(F.col("total_sales"), qty.cast("double"))).alias("avg_selling_price"),
        cost_band(F.col("_p.cost")).alias("cost_segment"))


def order_summary(silver_sales: DataFrame) -> DataFrame:
    """One row per order number: customer, dates, lines, amount, units, days to ship."""
    per = (silver_sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        F.min("sls_cust_id").alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("ship_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity")))
    return per.select(F.col("sls_ord_num").alias("order_number"), "customer_id", "order_date",
                      "ship_date", "line_count", "total_sales", "total_quantity",
                      F.datediff("ship_date", "order_date").alias("days_to_ship"))


def order_value_by_month(orders: DataFrame) -> DataFrame:
    """Orders, sales and the average value per order (not per line) per month."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_sales").alias("total_sales"))
            .withColumn("avg_order_value", F.col("total_sales") / F.col("orders")))


def _active_months(gold: Gold) -> DataFrame:
    """(customer_id, month) of each dated line of matched customers."""
    return (gold.lines(customer_cols=["customer_id"])
            .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .select("customer_id", month_start("order_date").alias("month")))


def cohort_retention(gold: Gold) -> DataFrame:
    """Customers by month of first order, counted as active in each later month."""
    active = _active_months(gold).distinct()
    # At most one row per customer and month, so the per-customer window is small.
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counts = (active.groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers"))
              .withColumn("months_since", months_between_calendar("cohort_month", "month")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))) \
            .over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def new_customers_by_month(gold: Gold) -> DataFrame:
    """New customers per month of first order, with the running total acquired."""
    firsts = _active_months(gold).groupBy("customer_id").agg(F.min("month").alias("first_order_month"))
    monthly = firsts.groupBy("first_order_month").agg(F.count(F.lit(1)).alias("new_customers"))
    # One row per month: a global running window over it is small.
    w = Window.orderBy("first_order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_customers", F.sum("new_customers").over(w))


def rfm_table(gold: Gold, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recency in days, distinct orders and total spend per matched customer with dated lines.

    Spend is summed as decimals, so that it comes out the same in whatever order
    the lines arrive; ranks are looked up by it.
    """
    return (gold.lines(customer_cols=["customer_id"])
            .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.datediff(F.lit(as_date(as_of)), F.max("order_date")).alias("recency_days"),
                F.countDistinct("order_number").alias("frequency"),
                F.coalesce(F.sum(F.col("sales_amount").try_cast("decimal(28,6)")), F.lit(0)).cast("double").alias("monetary")))


def rfm_scores(gold: Gold, as_of: dt.date | str = DEFAULT_AS_OF, levels: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..levels by rank among customers.

    A score is 1 + floor(levels x share of customers strictly worse), so
    equal values share a score.  The "strictly worse" counts are exact and
    computed per value range, never in a single task.
    """
    t = rfm_table(gold, as_of)
    t = count_beyond(t, [("frequency", "_f_below", False), ("monetary", "_m_below", False),
                         ("recency_days", "_r_above", True)], total="_n")

    def score(c):
        return (F.lit(1) + F.floor(F.lit(levels) * F.col(c) / F.col("_n"))).cast("int")

    return t.select("customer_id", "recency_days", "frequency", "monetary",
                    score("_r_above").alias("r_score"), score("_f_below").alias("f_score"),
                    score("_m_below").alias("m_score"))


def category_yearly_growth(gold: Gold) -> DataFrame:
    """Sales per category and year against the same category's previous calendar year."""
    yearly = (gold.lines(product_cols=["category"]).where(F.col("order_date").isNotNull())
              .groupBy("category", F.year("order_date").alias("order_year"))
              .agg(F.sum("sales_amount").alias("total_sales")))
    w = Window.partitionBy("category").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("total_sales").over(w))
    out = yearly.withColumn("prev_year_sales", prev)
    growth = F.when(F.col("prev_year_sales") != 0,
                    F.lit(100.0) * (F.col("total_sales") - F.col("prev_year_sales")) / F.col("prev_year_sales"))
    return out.select("category", F.col("order_year").cast("int").alias("order_year"), "total_sales",
                      "prev_year_sales", growth.alias("growth_pct"))


def shipping_performance(silver_sales: DataFrame) -> DataFrame:
    """Per order month: lines, mean and maximum days to ship, lines shipped after due."""
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    late = F.coalesce(F.col("sls_due_dt") < F.col("sls_ship_dt"), F.lit(False))
    return (silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(days).alias("avg_days_to_ship"),
                 F.max(days).alias("max_days_to_ship"),
                 F.count(F.when(late, F.lit(1))).alias("late_lines")))


def sales_cube(gold: Gold) -> DataFrame:
    """Sales for every roll-up of country, category and order year, subtotals flagged."""
    lines = gold.lines(customer_cols=["country"], product_cols=["category"]) \
                .withColumn("order_year", F.year("order_date").cast("int"))
    # Roll up the few combinations, not every line once for each grouping.
    cells = lines.groupBy("country", "category", "order_year").agg(F.sum("sales_amount").alias("sales"), F.count("*").alias("n"))
    return (cells.cube("country", "category", "order_year")
            .agg(F.grouping("country").cast("boolean").alias("all_country"),
                 F.grouping("category").cast("boolean").alias("all_category"),
                 F.grouping("order_year").cast("boolean").alias("all_year"),
                 F.sum("sales").alias("total_sales"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("lines")))


def _in_force(day: str) -> Column:
    """Whether a product version is valid on the given day."""
    return (F.col("prd_start_date") <= F.col(day)) & (F.col("prd_end_date").isNull() | (F.col("prd_end_date") >= F.col(day)))


def fact_sales_as_of(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Sales lines with the product version valid on the order date.

    An equi-join on the product number with the validity range as a join
    condition: Spark co-partitions on the key and tests the range per pair,
    and a product has only a handful of versions.  Product numbers holding a
    large share of the lines are salted so they spread over many tasks.
    """
    v = silver_products.select("prd_key", "prd_id", "prd_nm", "prd_cost", "prd_start_date", "prd_end_date")
    partitions = int(silver_sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = salt_counts(hot_keys(silver_sales, ["sls_prd_key"])["sls_prd_key"], partitions)
    left, right, cond = left_join_salted(silver_sales, v, "sls_prd_key", "prd_key", salts)
    return left.join(right, cond & _in_force("sls_order_dt"), "left").select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"), "prd_id", "prd_nm", "prd_cost")


def account_concentration(silver_sales: DataFrame, top: int = 10) -> DataFrame:
    """Per order month: how much of the sales the largest account and the top
    ``top`` accounts hold, to watch the skew one reseller puts on the joins.

    Lines aggregate to one row per (month, account) before any window, and
    the top-``top`` window per month is a rank limit, which Spark applies
    within each task before the shuffle.  Ties at a rank are broken by the
    smaller account id.
    """
    per = (silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
           .groupBy(month_start("sls_order_dt").alias("order_month"), "sls_cust_id")
           .agg(F.sum(F.coalesce(F.col("sls_sales"), F.lit(0.0))).alias("_sales")))
    months = per.groupBy("order_month").agg(F.sum("_sales").alias("total_sales"),
                                            F.count(F.lit(1)).alias("accounts"))
    w = Window.partitionBy("order_month").orderBy(F.desc("_sales"), F.asc("sls_cust_id"))
    tops = (per.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top)
            .groupBy("order_month").agg(
                F.max(F.when(F.col("_rank") == 1, F.col("sls_cust_id"))).alias("top_account_id"),
                F.max(F.when(F.col("_rank") == 1, F.col("_sales"))).alias("_top1"),
                F.sum("_sales").alias("_topn")))
    return months.join(tops, "order_month").select(
        "order_month", "total_sales", "accounts", "top_account_id",
        F.try_divide(F.col("_top1"), F.col("total_sales")).alias("top_account_share"),
        F.try_divide(F.col("_topn"), F.col("total_sales")).alias("top10_share"))


def order_basket_size(silver_sales: DataFrame) -> DataFrame:
    """Orders per month of order by number of distinct products on the order.

    The basket of an order is its distinct non-NULL product numbers; its
    month is that of its earliest order date (NULL when it has none).  Both
    steps are aggregations with map-side combine.
    """
    orders = (silver_sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num")
              .agg(month_start(F.min("sls_order_dt")).alias("order_month"),
                   F.countDistinct("sls_prd_key").alias("basket_size")))
    return orders.groupBy("order_month", "basket_size").agg(F.count(F.lit(1)).alias("orders"))


def product_margin(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Gross margin per product number and order year, at the cost in force on the order date.

    Lines without an amount, a quantity or a known cost (0 stands for a missing
    one) count in ``total_sales`` only.  All lines of a product and day share
    their version, so they are summed before versions are joined, and a
    best-seller brings one row per day to the join.
    """
    usable = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = silver_sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum("sls_sales").alias("_sales"), F.sum(F.when(usable, F.col("sls_sales"))).alias("_usable_sales"),
        F.sum(F.when(usable, F.col("sls_quantity"))).alias("_units"))
    versions = silver_products.select("prd_key", "prd_cost", "prd_start_date", "prd_end_date")
    costed = days.join(versions, (F.col("sls_prd_key") == F.col("prd_key")) & _in_force("sls_order_dt"), "left")
    known = F.col("prd_cost") > 0
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    sums = costed.groupBy(F.col("sls_prd_key").alias("product_number"), F.year("sls_order_dt").alias("order_year")).agg(
        total(F.col("_sales")).alias("total_sales"), total(F.when(known, F.col("_usable_sales"))).alias("costed_sales"),
        total(F.when(known, F.col("_units") * F.col("prd_cost"))).alias("cost_of_sales"))
    margin = F.col("costed_sales") - F.col("cost_of_sales")
    return sums.withColumn("gross_margin", margin).withColumn("margin_pct", F.try_divide(100 * margin, F.col("costed_sales")))


def product_price_changes(products: DataFrame) -> DataFrame:
    """Each version of a product number with its cost against the version before it.

    Takes the raw versions; exact repeats are one version.  A missing cost is 0,
    and a change is given only between two costs above 0.
    """
    versions = products.where(F.col("prd_key").isNotNull()).distinct().select(
        product_number("prd_key").alias("product_number"), F.col("prd_id").alias("product_id"),
        F.col("prd_start_date").alias("start_date"), F.coalesce("prd_cost", F.lit(0.0)).alias("cost"))
    order = Window.partitionBy("product_number").orderBy("start_date", "product_id", "cost")
    before = F.col("previous_cost")
    return versions.withColumn("previous_cost", F.lag("cost").over(order)).withColumn(
        "change_pct", F.when((F.col("cost") > 0) & (before > 0), 100 * (F.col("cost") - before) / before))


def sales_reconciliation(sales: DataFrame, gold: Gold) -> DataFrame:
    """Why the gold fact's total differs from the extract's, in five steps that add up.

    ``sales`` is the raw table and ``gold`` a build from it.  Repaired amounts
    change the sum; customers and products that stand in their dimension more
    than once repeat each of their lines.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    step = lambda number, lines, amount: F.struct(
        F.lit(number).alias("step_number"), F.lit(lines).cast("long").alias("lines"), amount.cast("double").alias("sales"))
    extract = sales.agg(F.count("*").alias("n"), total("sls_sales").alias("s")).select(
        F.array(step(1, F.col("n"), F.col("s")), step(2, 0, -F.col("s"))).alias("steps"))
    repeats = lambda rows, key, name: rows.groupBy(F.col(key).alias(f"_{key}")).agg(F.count("*").alias(name)).where(F.col(name) > 1)
    pairs = gold.sales.groupBy("sls_cust_id", "sls_prd_key").agg(F.count("*").alias("n"), total("sls_sales").alias("s"))
    pairs = (pairs.join(repeats(gold.customers_with("customer_id"), "customer_id", "c"), F.col("sls_cust_id") == F.col("_customer_id"), "left")
             .join(repeats(gold.products_with("product_number"), "product_number", "p"), F.col("sls_prd_key") == F.col("_product_number"), "left"))
    customers, products = F.coalesce("c", F.lit(1)), F.coalesce("p", F.lit(1))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    cleaned = pairs.agg(
        total("s").alias("s"), count(F.col("n") * (customers - 1)).alias("n3"), total(F.col("s") * (customers - 1)).alias("s3"),
        count(F.col("n") * customers * (products - 1)).alias("n4"), total(F.col("s") * customers * (products - 1)).alias("s4")).select(
        F.array(step(2, 0, F.col("s")), step(3, F.col("n3"), F.col("s3")), step(4, F.col("n4"), F.col("s4"))).alias("steps"))
    fact = gold.lines().agg(F.count("*").alias("n"), total("sales_amount").alias("s")).select(F.array(step(5, F.col("n"), F.col("s"))).alias("steps"))
    names = F.array(*map(F.lit, ("extract", "repair", "repeated customers", "repeated products", "gold")))
    return (extract.union(cleaned).union(fact).select(F.inline("steps")).groupBy("step_number").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
            .select("step_number", F.element_at(names, F.col("step_number")).alias("step"), "lines", "sales"))


def late_order_arrivals(sales: DataFrame) -> DataFrame:
    """Orders that arrive after a later-numbered order, and by how many lines.

    ``sales`` must come straight from Parquet files, as a line's position is its
    place in them, files taken by name.  An order arrives with its last line.
    The orders are written in ranges of their number, so that each range is
    compared on its own and with the earliest arrival of the ranges after it.
    """
    spark = sales.sparkSession
    placed = sales.select("sls_ord_num", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # One row a file.
    files = placed.groupBy("file").agg(F.count("*").alias("_n"))
    files = files.select("file", (F.sum("_n").over(Window.orderBy("file")) - F.col("_n")).alias("before"))
    orders = (placed.where(F.col("sls_ord_num").isNotNull()).groupBy(F.col("sls_ord_num").alias("order_number"))
              .agg(F.max(F.struct("file", "row")).alias("last")).select("order_number", "last.*").join(files, "file")
              .select("order_number", (F.col("before") + F.col("row") + 1).alias("arrival_position")))
    path = work_root(spark, f"order-arrivals-{uuid.uuid4().hex}")
    orders.repartitionByRange("order_number").withColumn("range", F.spark_partition_id()).write.parquet(path)
    orders = spark.read.schema("order_number string, arrival_position long, range int").parquet(path)
    # One row a range.
    later_ranges = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = orders.groupBy("range").agg(F.min("arrival_position").alias("_first")).select("range", F.min("_first").over(later_ranges).alias("_beyond"))
    later = Window.partitionBy("range").orderBy(F.desc("order_number")).rowsBetween(Window.unboundedPreceding, -1)
    first_later = F.least(F.min("arrival_position").over(later), F.col("_beyond"))
    return (orders.join(F.broadcast(ranges), "range").withColumn("delay", F.col("arrival_position") - first_later)
            .where(F.col("delay") > 0).select("order_number", "arrival_position", "delay"))
