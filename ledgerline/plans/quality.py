"""Data-quality checks and profiles.

A check returns its offending rows, so an empty result means it passes.
Profiles list values for review.  Checks on keys group with map-side
combine; checks on single rows are filters that push into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import cleanse as C
from ledgerline.functions.calendar import DEFAULT_AS_OF, as_date
from ledgerline.operators.skew import hot_keys, left_join_salted, salt_counts
from ledgerline.operators.versions import next_start

# Plausible bounds of raw yyyymmdd sales dates, and the oldest plausible birth date.
DATE_LO, DATE_HI = 19000101, 20500101
OLDEST_BIRTH = dt.date(1925, 1, 1)
SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def check_key(df: DataFrame, key: str) -> DataFrame:
    """Key values (NULL included) held by more than one row, or NULL, with their row count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where((F.col("row_count") > 1) | F.col(key).isNull()))


def check_padding(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    cond = None
    for c in cols:
        cond = C.has_padding(c) if cond is None else cond | C.has_padding(c)
    out = df.where(cond)
    return out.select(*keep) if keep else out


def profile_domain(df: DataFrame, col: str, label: str | None = None) -> DataFrame:
    return df.select(F.lit(label or col).alias("column_name"), F.col(col).alias("value")).distinct()


def profile_code_values(silver_customers: DataFrame, silver_products: DataFrame,
                        raw_categories: DataFrame) -> DataFrame:
    """Distinct values of the coded columns, to confirm standardization."""
    return (profile_domain(silver_customers, "cust_marital_status")
            .unionByName(profile_domain(silver_customers, "cust_gndr"))
            .unionByName(profile_domain(silver_products, "prd_line"))
            .unionByName(profile_domain(raw_categories, "maintenace")))


def check_product_cost(silver_products: DataFrame) -> DataFrame:
    return (silver_products.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0))
            .select("prd_id", "prd_key", "prd_cost"))


def check_product_dates(silver_products: DataFrame) -> DataFrame:
    return (silver_products.where(F.col("prd_end_date") < F.col("prd_start_date"))
            .select("prd_id", "prd_key", "prd_start_date", "prd_end_date"))


def check_zero_dates(raw_sales: DataFrame, cols: list[str] = SALES_DATE_COLUMNS) -> DataFrame:
    cond = None
    for c in cols:
        cond = (F.col(c) == 0) if cond is None else cond | (F.col(c) == 0)
    # A NULL date makes its comparison NULL, which the filter drops; written
    # this way the predicate reaches the Parquet scan.
    return raw_sales.where(cond).select("sls_ord_num", *cols)


def profile_next_start(raw_products: DataFrame) -> DataFrame:
    """Each raw version beside the start of the next version of the same key."""
    return raw_products.select("prd_id", "prd_key", "prd_start_date", "prd_end_date",
                               next_start(["prd_key"], "prd_start_date", ["prd_id"])
                               .alias("next_start_date"))


def profile_gender_mapping(raw_demographics: DataFrame) -> DataFrame:
    return raw_demographics.select(F.col("gen").alias("gen_raw"), C.erp_gender("gen").alias("gen_clean"))


def check_int_dates(raw_sales: DataFrame, lo: int = DATE_LO, hi: int = DATE_HI,
                    cols: list[str] = SALES_DATE_COLUMNS) -> DataFrame:
    """One row per (line, date column) whose value is malformed or out of bounds."""
    long = raw_sales.unpivot(["sls_ord_num"], cols, "column_name", "raw_value")
    v = F.col("raw_value")
    bad = ((F.length(v.cast("string")) != 8) | C.int_to_date(v).isNull() | (v < lo) | (v > hi))
    return long.where(v.isNotNull() & (v != 0) & bad)


def check_ship_after_order(silver_sales: DataFrame) -> DataFrame:
    o = F.col("sls_order_dt")
    cond = (F.col("sls_ship_dt") < o) | (F.col("sls_due_dt") < o)
    return silver_sales.where(cond).select("sls_ord_num", "sls_prd_key", *SALES_DATE_COLUMNS)


def check_birthdates(raw_demographics: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                     oldest: dt.date | str = OLDEST_BIRTH) -> DataFrame:
    d = C.iso_date_text("bdate")
    problem = (F.when(d.isNull(), "unreadable").when(d > F.lit(as_date(as_of)), "future")
               .when(d < F.lit(as_date(oldest)), "too_old"))
    return (raw_demographics.where(F.col("bdate").isNotNull())
            .select("cid", "bdate", problem.alias("problem")).where(F.col("problem").isNotNull()))


def check_measures(raw_sales: DataFrame) -> DataFrame:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    missing = s.isNull() | q.isNull() | p.isNull()
    cond = missing | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p)
    return raw_sales.where(cond).select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")


def check_erp_duplicate_ids(silver_demographics: DataFrame, silver_locations: DataFrame) -> DataFrame:
    def dupes(df, source):
        return (df.groupBy("cid").agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1)
                .select(F.lit(source).alias("source"), "cid", "row_count"))
    return dupes(silver_demographics, "demographics").unionByName(dupes(silver_locations, "locations"))


def _flag_match(df: DataFrame, key: str, other: DataFrame, other_key: str, flag: str,
                salts: dict | None = None) -> DataFrame:
    """Add ``flag``: true where ``key`` has no equal value in ``other``.

    ``other`` is reduced to its distinct keys first, so the join keeps the
    multiplicity of ``df``; ``salts`` spreads hot keys of ``df`` over many tasks.
    """
    keys = other.select(F.col(other_key).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
                .withColumn("_hit", F.lit(True))
    left, right, cond = left_join_salted(df, keys, key, "_k", salts or {})
    return (left.join(right, cond, "left")
            .withColumn(flag, F.col("_hit").isNull())
            .drop("_k", "_hit", "_lsalt", "_rsalt"))


def check_orphan_sales(silver_sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    lines = silver_sales.select("sls_ord_num", "sls_cust_id", "sls_prd_key")
    hot = hot_keys(lines, ["sls_cust_id", "sls_prd_key"])
    partitions = int(silver_sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = _flag_match(lines, "sls_cust_id", dim_customers, "customer_id", "_no_c",
                        salt_counts(hot["sls_cust_id"], partitions))
    lines = _flag_match(lines, "sls_prd_key", dim_products, "product_number", "_no_p",
                        salt_counts(hot["sls_prd_key"], partitions))
    missing = (F.when(F.col("_no_c") & F.col("_no_p"), "both").when(F.col("_no_c"), "customer")
               .when(F.col("_no_p"), "product"))
    return (lines.select("sls_ord_num", "sls_cust_id", "sls_prd_key", missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def check_unmatched_customers(silver_customers: DataFrame, silver_demographics: DataFrame,
                              silver_locations: DataFrame) -> DataFrame:
    c = silver_customers.select("cust_id", "cust_key")
    c = _flag_match(c, "cust_key", silver_demographics, "cid", "no_demographics")
    c = _flag_match(c, "cust_key", silver_locations, "cid", "no_location")
    return c.where(F.col("no_demographics") | F.col("no_location"))
