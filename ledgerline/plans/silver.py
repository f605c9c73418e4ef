"""Silver layer: cleaned, standardized copies of the six bronze tables.

Each function takes a bronze DataFrame and returns a lazy DataFrame.  Only
customers (newest row per id) and products (end dates from the next
version's start) move data between tasks; the others are row-local
projections that fuse into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import cleanse as C
from ledgerline.functions.calendar import DEFAULT_AS_OF, as_date
from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.versions import validity_end
from ledgerline.sources.tables import Bronze, LazyTables, _table


def silver_customers(customers: DataFrame, through: str = "cust_gndr") -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded.

    A NULL creation date counts as the newest; rows without an id are
    dropped.  Records are cleaned first, so ties between records of the
    same date are broken on cleaned values, exactly as the streaming upsert
    breaks them.

    Ties are broken from left to right, so the columns after ``through`` can be
    left out (but for the creation date) without changing the others.
    """
    columns = {
        "cust_id": F.col("cust_id"), "cust_key": F.col("cust_key"),
        "cust_firstname": C.strip_spaces("cust_firstname"),
        "cust_lastname": C.strip_spaces("cust_lastname"),
        "cust_marital_status": C.marital_status("cust_marital_status"),
        "cust_gndr": C.crm_gender("cust_gndr"),
    }
    kept = list(columns)[: list(columns).index(through) + 1]
    cleaned = customers.select(*[columns[c].alias(c) for c in kept], "cust_create_date")
    return latest_per_key(cleaned, ["cust_id"], "cust_create_date", nulls_newest=True)


def silver_products(products: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every product version with a rebuilt end date, split key, filled cost and decoded line.

    End dates ignore the source: a version ends the day before the next
    version of the same (unsplit) key starts, and the last stays open.
    """
    return products.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        C.strip_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0.0)).alias("prd_cost"),
        C.product_line("prd_line").alias("prd_line"),
        "prd_start_date",
        validity_end(["prd_key"], "prd_start_date", 1, tie_breaks=["prd_id"]).alias("prd_end_date"),
        F.lit(as_date(as_of)).alias("dwh_create_date"),
    )


def silver_sales_columns(as_of: dt.date | str = DEFAULT_AS_OF, literal: bool = False) -> list:
    """The cleaning projection of a sales line, reusable by batch and streaming jobs.

    With ``literal`` the source system's stored values are reproduced: its
    load bound the repaired price to the quantity column (rounded half to
    even) and the unrounded repaired quantity to the price column.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    if literal:
        derived_qty = F.when(F.col(q).isNull() | (F.col(q) <= 0), F.try_divide(F.col(s), F.col(p))) \
                       .otherwise(F.col(q).cast("double"))
        measures = [C.repaired_sales(s, q, p).alias("sls_sales"),
                    F.bround(C.repaired_price(s, q, p), 0).try_cast("int").alias("sls_quantity"),
                    derived_qty.alias("sls_price")]
    else:
        measures = [C.repaired_sales(s, q, p).alias("sls_sales"),
                    C.repaired_quantity(s, q, p).alias("sls_quantity"),
                    C.repaired_price(s, q, p).alias("sls_price")]
    return [
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.int_to_date("sls_order_dt").alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt").alias("sls_due_dt"),
        *measures,
        F.lit(as_date(as_of)).alias("dwh_create_date"),
    ]


def silver_sales(sales: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, literal: bool = False) -> DataFrame:
    """Sales lines with dates converted and measures repaired from each other.

    No line is dropped.  All three repairs read the raw values.  Quantity
    and price land in their own columns unless ``literal`` asks for the
    source system's swapped binding.
    """
    return sales.select(*silver_sales_columns(as_of, literal))


def silver_demographics(demographics: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                        literal: bool = False) -> DataFrame:
    """ERP demographics: legacy id prefix removed, unusable birth dates dropped, gender decoded.

    With ``literal`` an unrecognized gender keeps the source system's
    spelling ``Uknown``.
    """
    as_of = as_date(as_of)
    gender = C.decode("gen", C.ERP_GENDER, C.ERP_UNKNOWN_LITERAL) if literal else C.erp_gender("gen")
    birth = C.iso_date_text("bdate")
    return demographics.select(
        C.strip_legacy_prefix("cid").alias("cid"),
        F.when(birth <= F.lit(as_of), F.col("bdate")).alias("bdate"),
        gender.alias("gen"),
        F.lit(as_of).alias("dwh_create_date"),
    )


def silver_locations(locations: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """ERP locations: dashes removed from ids, country codes spelled out."""
    return locations.select(
        C.remove_char("cid", "-").alias("cid"),
        C.country_name("cntry").alias("cntry"),
        F.lit(as_date(as_of)).alias("dwh_create_date"),
    )


def silver_categories(categories: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The ERP category lookup, unchanged, stamped with the load date."""
    return categories.select("id", "cat", "subcat", "maintenace",
                             F.lit(as_date(as_of)).alias("dwh_create_date"))


class Silver(LazyTables):
    """The six silver tables of one load, in source order, each built on first use."""

    NAMES = ("customers", "products", "sales", "categories", "demographics", "locations")
    customers = _table("customers")
    products = _table("products")
    sales = _table("sales")
    categories = _table("categories")
    demographics = _table("demographics")
    locations = _table("locations")


def build_silver(bronze: Bronze, as_of: dt.date | str = DEFAULT_AS_OF) -> Silver:
    """All six silver tables from one bronze load."""
    return Silver(
        lambda: silver_customers(bronze.customers),
        lambda: silver_products(bronze.products, as_of),
        lambda: silver_sales(bronze.sales, as_of),
        lambda: silver_categories(bronze.categories, as_of),
        lambda: silver_demographics(bronze.demographics, as_of),
        lambda: silver_locations(bronze.locations, as_of),
    )
