"""Declared schemas of the stored tables and readers for the bronze ones.

Schemas are fixed, never inferred: every column is nullable, ids are 64-bit,
raw sales dates are ``yyyymmdd`` integers, amounts are doubles and the
remaining columns are text or dates.  Column order follows the source
layouts, which matters for positional CSV loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Maximum length of any stored string in the source system.
MAX_TEXT_LENGTH = 50


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in ddl])


S, L, I, D, DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()

BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema([
        ("cust_id", L), ("cust_key", S), ("cust_firstname", S), ("cust_lastname", S),
        ("cust_marital_status", S), ("cust_gndr", S), ("cust_create_date", DT)]),
    "crm_prd_info": _schema([
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", D), ("prd_line", S),
        ("prd_start_date", DT), ("prd_end_date", DT)]),
    "crm_sales_details": _schema([
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", D), ("sls_quantity", I),
        ("sls_price", D)]),
    "erp_px_cat_g1v2": _schema([("id", S), ("cat", S), ("subcat", S), ("maintenace", S)]),
    "erp_cust_az12": _schema([("cid", S), ("bdate", S), ("gen", S)]),
    "erp_loc_a101": _schema([("cid", S), ("cntry", S)]),
}

_LOADED = ("dwh_create_date", DT)
SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": BRONZE_SCHEMAS["crm_cust_info"],
    "crm_prd_info": _schema([
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", D), ("prd_line", S),
        ("prd_start_date", DT), ("prd_end_date", DT), _LOADED]),
    "crm_sales_details": _schema([
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", DT),
        ("sls_ship_dt", DT), ("sls_due_dt", DT), ("sls_sales", D), ("sls_quantity", I),
        ("sls_price", D), _LOADED]),
    "erp_px_cat_g1v2": _schema([("id", S), ("cat", S), ("subcat", S), ("maintenace", S), _LOADED]),
    "erp_cust_az12": _schema([("cid", S), ("bdate", S), ("gen", S), _LOADED]),
    "erp_loc_a101": _schema([("cid", S), ("cntry", S), _LOADED]),
}
GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema([
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S), ("last_name", S),
        ("country", S), ("marital_status", S), ("gender", S), ("birthday", S), ("create_date", DT)]),
    "dim_products": _schema([
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S), ("category_id", S),
        ("category", S), ("sub_category", S), ("maintenace", S), ("product_line", S), ("cost", D), ("start_date", DT)]),
    "fact_sales": _schema([
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", DT), ("shipping_date", DT),
        ("due_date", DT), ("sales_amount", D), ("quantity", I), ("price", D)]),
}

# Load order of the bronze layer: CRM customers, products, sales, then ERP.
BRONZE_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
                 "erp_px_cat_g1v2", "erp_cust_az12", "erp_loc_a101"]


class LazyTables:
    """A fixed set of named tables, each given as a DataFrame or as a function
    building one; a table is built on first use only."""

    NAMES: tuple[str, ...] = ()

    def __init__(self, *tables):
        if len(tables) != len(self.NAMES):
            raise TypeError(f"expected {len(self.NAMES)} tables, got {len(tables)}")
        self._tables = dict(zip(self.NAMES, tables))

    def get(self, name: str) -> DataFrame:
        t = self._tables[name]
        if callable(t) and not isinstance(t, DataFrame):
            t = self._tables[name] = t()
        return t

    def by_name(self) -> dict[str, DataFrame]:
        return {source: self.get(attr) for source, attr in zip(BRONZE_TABLES, self.NAMES)}

    @classmethod
    def from_mapping(cls, tables: dict):
        return cls(*(tables[name] for name in BRONZE_TABLES))


def _table(attr: str):
    return property(lambda self: self.get(attr))


class Bronze(LazyTables):
    """The six raw tables of one load, in source order."""

    NAMES = ("customers", "products", "sales", "categories", "demographics", "locations")
    customers = _table("customers")          # crm_cust_info
    products = _table("products")            # crm_prd_info
    sales = _table("sales")                  # crm_sales_details
    categories = _table("categories")        # erp_px_cat_g1v2
    demographics = _table("demographics")    # erp_cust_az12
    locations = _table("locations")          # erp_loc_a101


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one bronze table stored as ``<base_dir>/<name>.parquet``.

    The declared schema is applied on read, so no footer inference runs and a
    column of the wrong type fails loudly.
    """
    return spark.read.schema(BRONZE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, base_dir: str) -> Bronze:
    """The six bronze tables of one folder, each read on first use."""
    return Bronze.from_mapping({name: (lambda n=name: read_table(spark, base_dir, n)) for name in BRONZE_TABLES})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns, in declared order and types.

    Every declared column must be present (a missing one is an error rather
    than a silent NULL column); extra columns are dropped and values are
    cast to the declared types.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
