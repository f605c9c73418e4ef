"""A release of the sales history without personal data.

Customer ids are replaced by keyed hashes.  The key lies in a table of its own,
outside the release, so nobody can try out ids without it, and the next release
gives every customer the same code.  Spark reads the key only where codes are
made; it appears in no query plan and no log.  Traits are released only if enough
customers share them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import month_start
from ledgerline.functions.cleanse import iso_date_text
from ledgerline.operators.skew import left_join_salted, salt_counts
from ledgerline.plans.gold import Gold

# Fewer customers than this with the same traits could be recognized by them.
LEAST_GROUP = 10
TRAITS = ("country", "gender", "birth_decade")
_KEY = "inner binary, outer binary"


def release_key(spark: SparkSession, path: str) -> DataFrame:
    """The secret key stored at ``path``, drawn at random if there is none yet."""
    drawn = spark.createDataFrame([(secrets.token_bytes(64), secrets.token_bytes(64))], _KEY)
    drawn.coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.schema(_KEY).parquet(path)


def customer_traits(dimension: DataFrame) -> DataFrame:
    """One row per customer id: the smallest country and gender, and the decade of the earliest birthday."""
    year = F.year(F.min(iso_date_text("birthday")))
    return dimension.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.min("country").alias("country"), F.min("gender").alias("gender"), (year - year % 10).cast("int").alias("birth_decade"))


def released_customers(buyers: DataFrame, traits: DataFrame, key: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """``customer_id, customer_code`` and traits of the buyers whose traits at least ``least_group`` buyers share.

    ``buyers`` has one row for each ``customer_id`` with sales.  A missing trait
    counts as a value of its own.
    """
    known = buyers.join(traits, "customer_id")
    common = known.groupBy(*TRAITS).count().where(F.col("count") >= least_group).select(*[F.col(t).alias(f"_{t}") for t in TRAITS])
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    # The key is a single row, so every customer still gives one row.
    keyed = known.join(common, same, "left_semi").crossJoin(F.broadcast(key))
    inner = F.unhex(F.sha2(F.concat("inner", F.col("customer_id").cast("string").cast("binary")), 256))
    return keyed.select("customer_id", F.sha2(F.concat("outer", inner), 256).alias("customer_code"), *TRAITS)


def anonymous_sales(gold: Gold, key: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """Every cleaned sales line with its customer's code and traits, but without ids, names, days or order numbers.

    Code and traits are NULL for customers with rare traits and for those that
    the customer dimension doesn't know.
    """
    buyers = gold.sales.where("sls_cust_id IS NOT NULL").select(F.col("sls_cust_id").alias("customer_id")).distinct()
    traits = customer_traits(gold.customers_with("customer_id", "country", "gender", "birthday"))
    lines = gold.sales.select("sls_cust_id", "sls_ord_num", month_start("sls_order_dt").alias("order_month"), F.col("sls_prd_key").alias("product_number"),
                              F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"))
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right, matched = left_join_salted(lines, released_customers(buyers, traits, key, least_group), "sls_cust_id", "customer_id",
                                            salt_counts(gold.hot.get("sls_cust_id", {}), partitions), ["sls_ord_num"])
    return left.join(right, matched, "left").select("customer_code", *TRAITS, "order_month", "product_number", "sales_amount", "quantity")
