"""Approximate, sampled and model-based analytics for very large sales histories.

Sketches (HyperLogLog distinct counts, quantile summaries, heavy-hitter
summaries) trade a bounded error for a fixed-size state per task; sampling
and models read the whole history once.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF, as_date, month_start
from ledgerline.operators.forecast import linear_trend, month_index, seasonal_forecast
from ledgerline.operators.itemsets import association_rules, baskets, frequent_itemsets
from ledgerline.plans.analytics import rfm_table
from ledgerline.plans.gold import Gold
from ledgerline.session import work_root

# First month of the sales history; trend x values count months from it.
TREND_ORIGIN = dt.date(2015, 1, 1)


def approx_monthly_customers(silver_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative std. error ``rsd``)."""
    return (silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
            .groupBy(month_start("sls_order_dt").alias("order_month"))
            .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order value; rank error at most n / ``accuracy``."""
    qs = [float(q) for q in quantiles]
    est = (orders.where(F.col("total_sales").isNotNull())
           .agg(F.percentile_approx("total_sales", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value"))


def approx_top_products(raw_sales: DataFrame, min_share: float = 0.002,
                        max_error_share: float = 0.0004) -> DataFrame:
    """Products on at least ``min_share`` of sales lines, with estimated line counts."""
    most = math.ceil(1 / (min_share - max_error_share))
    found = raw_sales.agg(F.call_function("approx_top_k", F.col("sls_prd_key"), F.lit(most + 1), F.lit(math.ceil(5 / max_error_share))).alias("top"), F.count("*").alias("n"))
    return (found.select("n", F.explode("top").alias("t")).select(F.col("t.item").alias("sls_prd_key"), F.col("t.count").alias("approx_lines"), "n")
            .where(F.col("sls_prd_key").isNotNull() & (F.col("approx_lines") >= (min_share - max_error_share) * F.col("n"))).drop("n"))


def sales_sample_by_category(gold: Gold, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each fact line kept independently with probability ``fraction``.

    Bernoulli sampling keeps the same fraction of every category stratum
    (unmatched lines form a NULL stratum) without counting strata first.
    """
    lines = gold.lines(product_cols=["category"])
    return (lines.sample(withReplacement=False, fraction=fraction, seed=seed)
            .select("category", "order_number", "order_date", "sales_amount", "quantity", "price"))


def monthly_category_sales(gold: Gold) -> DataFrame:
    """Monthly sales totals per category, for months with dated lines."""
    return (gold.lines(product_cols=["category"]).where(F.col("order_date").isNotNull())
            .groupBy("category", month_start("order_date").alias("month"))
            .agg(F.sum("sales_amount").alias("sales")))


def sales_trend_fit(gold: Gold, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares monthly sales trend per category (slope = growth per month)."""
    monthly = monthly_category_sales(gold).withColumn("x", month_index("month", origin))
    return linear_trend(monthly, "category", "x", "sales")


def monthly_sales_forecast(gold: Gold, as_of: dt.date | str = DEFAULT_AS_OF, horizon: int = 12,
                           origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Sales forecast per category for the ``horizon`` months from the month of ``as_of``.

    Only months before it are learnt from, so placeholder far-future order
    dates in the extracts do not move the forecast window.
    """
    start = as_date(as_of).replace(day=1)
    ahead = seasonal_forecast(monthly_category_sales(gold), "category", "month", "sales", origin, start, horizon)
    return ahead.select("category", F.col("forecast_month").alias("order_month"), "forecast_sales")


def customer_clusters(gold: Gold, k: int = 4, as_of: dt.date | str = DEFAULT_AS_OF,
                      seed: int = 7) -> DataFrame:
    """Behavioural clusters of customers from recency, frequency and spend.

    Features are log-scaled (spend and order counts are heavy-tailed) and
    standardized, then grouped by Spark's distributed k-means.  Both steps and
    the result read the customers' figures, so these are stored first.
    """
    figures = rfm_table(gold, as_of)
    spark = figures.sparkSession
    folder = f"{work_root(spark, 'clusters')}/{uuid.uuid4().hex}"
    figures.write.parquet(folder)
    t = spark.read.schema(figures.schema).parquet(folder).select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"))
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(t)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    return (model.transform(scaled)
            .select("customer_id", F.col("cluster").cast("int").alias("cluster"),
                    "recency_days", "frequency", "monetary"))


def frequent_product_sets(raw_sales: DataFrame, min_support: float = 0.001, max_size: int = 3) -> DataFrame:
    return frequent_itemsets(baskets(raw_sales, "sls_ord_num", "sls_prd_key"), min_support, max_size)


def product_association_rules(raw_sales: DataFrame, min_support: float = 0.0002,
                              min_confidence: float = 0.05) -> DataFrame:
    return association_rules(baskets(raw_sales, "sls_ord_num", "sls_prd_key"), min_support, min_confidence)


