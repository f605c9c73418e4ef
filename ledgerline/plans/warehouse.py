"""Load jobs: bronze, silver and gold refreshes with atomic publication and an audit log.

Storage layout under one root folder (a shared file system or object store):

``<layer>/<table>/run_id=<run_id>/``
    Parquet files of one table as written by one run.  A run never writes
    into another run's folder, so a failed or stopped run leaves every
    earlier table untouched.
``_commits/``
    Append-only Parquet log with one row per (run, layer) that finished.
    Appending it is the publish step: readers resolve each layer to the
    newest committed run, so all tables of a run become visible together.
    All tables can also be read in SQL, as ``bronze.crm_cust_info`` or
    ``gold.fact_sales``; these views look the run up in this log too, so they
    switch together.
``_audit/``
    Append-only Parquet log with one row per table attempted: rows written,
    seconds taken, status and error.

Jobs raise on failure after recording it; nothing is swallowed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import DEFAULT_AS_OF
from ledgerline.operators.skew import hot_keys
from ledgerline.plans import quality as Q
from ledgerline.plans import reports as R
from ledgerline.plans.gold import (SALES_JOIN_KEYS, Gold, dim_customers, dim_products,
                                   fact_sales, summed_sales)
from ledgerline.plans.silver import Silver, build_silver
from ledgerline.session import compiled_stages
from ledgerline.sources.extracts import numbered_lines, read_extract, split_typed, text_lines
from ledgerline.sources.tables import BRONZE_SCHEMAS, BRONZE_TABLES, GOLD_SCHEMAS, SILVER_SCHEMAS, Bronze, conform

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("logged_at", T.TimestampType()),
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])
LAYERS = {"bronze": BRONZE_SCHEMAS, "silver": SILVER_SCHEMAS, "gold": GOLD_SCHEMAS}


class Warehouse:
    """Run-versioned tables under ``root`` with an append-only commit log and audit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Empty appends create both logs, so first reads find typed, empty tables.
        for folder, schema in (("_audit", AUDIT_SCHEMA), ("_commits", COMMIT_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.root}/{folder}")

    # --- paths and logs -----------------------------------------------------
    @staticmethod
    def new_run_id() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def table_path(self, run_id: str, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/run_id={run_id}"

    def _append(self, folder: str, rows: list[tuple], schema: T.StructType) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{folder}")

    def _log(self, folder: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")

    def audit(self) -> DataFrame:
        return self._log("_audit", AUDIT_SCHEMA)

    def commits(self) -> DataFrame:
        return self._log("_commits", COMMIT_SCHEMA)

    # --- writing ------------------------------------------------------------
    def write(self, run_id: str, layer: str, table: str, build: Callable[[], DataFrame]) -> int:
        """Build and write one table of a run and audit it; raise after auditing a failure.

        ``build`` is called here, so that a missing source or a failing
        preparatory job leaves its audit row too.
        """
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        start = time.perf_counter()
        try:
            with compiled_stages(self.spark):
                build().observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
                  .parquet(self.table_path(run_id, layer, table))
            rows = int(obs.get["rows"])
        except Exception as e:
            self._append("_audit", [(run_id, layer, table, None, time.perf_counter() - start, "failed",
                                     str(e), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                         AUDIT_SCHEMA)
            raise
        self._append("_audit", [(run_id, layer, table, rows, time.perf_counter() - start, "ok", None,
                                 dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], AUDIT_SCHEMA)
        return rows

    def commit(self, run_id: str, layers: Iterable[str]) -> None:
        """Publish the listed layers of a run in one append to the commit log."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._append("_commits", [(run_id, layer, now) for layer in layers], COMMIT_SCHEMA)

    def publish(self, run_id: str, layers: Iterable[str]) -> None:
        """Commit layers of a run, and let SQL read their tables as ``<layer>.<table>``.

        The views look the newest run up when they are read, so the tables of a
        run switch together.
        """
        self.commit(run_id, layers)
        for layer in layers:
            if layer in LAYERS:
                self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
            for table, schema in LAYERS.get(layer, {}).items():
                self.spark.sql(f"""
                    CREATE OR REPLACE VIEW {layer}.{table} AS SELECT {", ".join(schema.names)} FROM parquet.`{self.root}/{layer}/{table}`
                    WHERE run_id = (SELECT max_by(run_id, struct(committed_at, run_id)) FROM parquet.`{self.root}/_commits`
                                    WHERE layer IN ('{layer}', '{layer}.{table}'))""")

    # --- reading ------------------------------------------------------------
    def latest_run(self, layer: str, table: str | None = None) -> str | None:
        """The newest committed run holding ``layer``, or ``table`` of it (the commit log is tiny).

        A run that loads one table alone commits it as ``layer.table``.
        """
        row = (self.commits().where(F.col("layer").isin(layer, f"{layer}.{table}"))
               .orderBy(F.desc("committed_at"), F.desc("run_id")).select("run_id").first())
        return row[0] if row else None

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.latest_run(layer, table)
        if run_id is None:
            raise LookupError(f"no committed run holds layer {layer!r}")
        return self.spark.read.parquet(self.table_path(run_id, layer, table))

    def bronze(self, run_id: str | None = None) -> Bronze:
        return Bronze.from_mapping({t: self.read("bronze", t, run_id) for t in BRONZE_TABLES})

    def silver(self, run_id: str | None = None) -> Silver:
        run_id = run_id or self.latest_run("silver")
        return Silver.from_mapping({t: self.read("silver", t, run_id) for t in BRONZE_TABLES})

    def gold(self, run_id: str | None = None) -> Gold:
        run_id = run_id or self.latest_run("gold")
        return Gold(self.read("gold", "dim_customers", run_id), self.read("gold", "dim_products", run_id),
                    self.read("gold", "fact_sales", run_id))


def _result(rows: list[tuple], names: list[str], spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType() if i < len(names) - 1 else T.LongType())
                           for i, n in enumerate(names)])
    return spark.createDataFrame(rows, schema)

# --- layer steps ------------------------------------------------------------------


def write_bronze(wh: Warehouse, run_id: str, source_dir: str) -> list[tuple]:
    """Read the six CSV extracts ``<source_dir>/<table>.csv`` and write them as bronze."""
    return [(t, wh.write(run_id, "bronze", t, lambda t=t: conform(
                read_extract(wh.spark, f"{source_dir.rstrip('/')}/{t}.csv", t), BRONZE_SCHEMAS[t])))
            for t in BRONZE_TABLES]


def write_silver(wh: Warehouse, run_id: str, bronze: Bronze, as_of=DEFAULT_AS_OF) -> list[tuple]:
    silver = build_silver(bronze, as_of)
    return [(t, wh.write(run_id, "silver", t, lambda t=t, name=name: conform(silver.get(name), SILVER_SCHEMAS[t])))
            for t, name in zip(BRONZE_TABLES, Silver.NAMES)]


def write_gold(wh: Warehouse, run_id: str, silver: Silver) -> list[tuple]:
    """Write both dimensions, then the fact from the dimensions as written,
    so every key in the fact exists in this run's dimensions."""
    tables = {
        "dim_customers": lambda: dim_customers(silver.customers, silver.demographics, silver.locations),
        "dim_products": lambda: dim_products(silver.products, silver.categories),
        "fact_sales": lambda: fact_sales(
            silver.sales, wh.read("gold", "dim_customers", run_id), wh.read("gold", "dim_products", run_id),
            hot_keys(silver.sales, SALES_JOIN_KEYS)),
    }
    return [(t, wh.write(run_id, "gold", t, lambda t=t, build=build: conform(build(), GOLD_SCHEMAS[t])))
            for t, build in tables.items()]

# --- jobs -------------------------------------------------------------------------


def load_bronze(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Load the six extracts into bronze; all six are published together or none."""
    wh = Warehouse(spark, root)
    run_id = wh.new_run_id()
    rows = write_bronze(wh, run_id, source_dir)
    wh.publish(run_id, ["bronze"])
    return _result(rows, ["table_name", "row_count"], spark)


def load_silver(spark: SparkSession, bronze: Bronze, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the six silver tables from bronze; published together or not at all."""
    wh = Warehouse(spark, root)
    run_id = wh.new_run_id()
    rows = write_silver(wh, run_id, bronze, as_of)
    wh.publish(run_id, ["silver"])
    return _result(rows, ["table_name", "row_count"], spark)


def publish_gold(spark: SparkSession, silver: Silver, root: str) -> DataFrame:
    """Build and publish the star schema from silver."""
    wh = Warehouse(spark, root)
    run_id = wh.new_run_id()
    rows = write_gold(wh, run_id, silver)
    wh.publish(run_id, ["gold"])
    return _result(rows, ["table_name", "row_count"], spark)


def warehouse_refresh(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF,
                      run_id: str | None = None) -> DataFrame:
    """Extracts to bronze, silver and gold in one run, published at once at the end.

    Each layer is read back from what the run wrote, which cuts lineage
    between layers.  On any failure the run raises after its audit rows are
    written, and readers keep the previous complete run.
    """
    wh = Warehouse(spark, root)
    run_id = run_id or wh.new_run_id()
    bronze_rows = write_bronze(wh, run_id, source_dir)
    silver_rows = write_silver(wh, run_id, wh.bronze(run_id), as_of)
    gold_rows = write_gold(wh, run_id, wh.silver(run_id))
    wh.publish(run_id, ["bronze", "silver", "gold"])
    rows = ([("bronze", t, n, "ok") for t, n in bronze_rows] + [("silver", t, n, "ok") for t, n in silver_rows]
            + [("gold", t, n, "ok") for t, n in gold_rows])
    schema = T.StructType([T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType()), T.StructField("status", T.StringType())])
    return spark.createDataFrame(rows, schema)


def data_catalog(spark: SparkSession) -> DataFrame:
    """Every column of the published tables: its place, declared type, and how many rows lack a value.

    Reads the tables by their SQL names, each in one pass, and fails if one
    departs from its declared schema.
    """
    found = []
    for layer, tables in LAYERS.items():
        for name, schema in tables.items():
            table = spark.table(f"{layer}.{name}")
            if [(f.name, f.dataType) for f in table.schema] != [(f.name, f.dataType) for f in schema]:
                raise ValueError(f"{layer}.{name} departs from its declared schema: {table.schema.simpleString()}")
            columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                         F.col("_rows").alias("row_count"), (F.col("_rows") - F.col(f"_{i}")).alias("null_count")) for i, f in enumerate(schema, 1)])
            counts = table.agg(F.count("*").alias("_rows"), *[F.count(f.name).alias(f"_{i}") for i, f in enumerate(schema, 1)])
            found.append(counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.union, found)


def load_audit(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run one warehouse refresh and return the audit rows it appended."""
    wh = Warehouse(spark, root)
    run_id = wh.new_run_id()
    try:
        warehouse_refresh(spark, source_dir, root, as_of, run_id=run_id)
    finally:
        audit = wh.audit().where(F.col("run_id") == run_id).drop("logged_at")
    return audit


def _materialized_gold(spark: SparkSession, silver: Silver, root: str) -> tuple[Warehouse, str, Gold]:
    wh = Warehouse(spark, root)
    run_id = wh.new_run_id()
    write_gold(wh, run_id, silver)
    wh.publish(run_id, ["gold"])
    return wh, run_id, wh.gold(run_id)


def report_refresh(spark: SparkSession, silver: Silver, root: str) -> DataFrame:
    """Publish gold once, then write all nineteen reports from that one build.

    Most reports only add sales lines up; they read sums stored once per key
    instead of the fact.
    """
    wh, run_id, gold = _materialized_gold(spark, silver, root)
    source = {}
    for key, names in R.READ_SUMS.items():
        wh.write(run_id, "staging", f"sales_by_{key}", lambda: summed_sales(gold.fact, key))
        source |= dict.fromkeys(names, Gold(gold.customers, gold.products, wh.read("staging", f"sales_by_{key}", run_id)))
    rows = [(name, wh.write(run_id, "reports", name, lambda name=name, fn=fn: fn(source.get(name, gold))))
            for name, fn in R.REPORTS.items()]
    wh.commit(run_id, ["reports"])
    return _result(rows, ["report_name", "row_count"], spark)


def quality_checks(silver: Silver, gold: Gold, raw: Bronze, as_of=DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """Every data-quality check of one build, by name."""
    return {
        "check_customer_keys": lambda: Q.check_key(silver.customers, "cust_id"),
        "check_product_ids": lambda: Q.check_key(silver.products, "prd_id"),
        "check_customer_padding": lambda: Q.check_padding(
            silver.customers, ["cust_firstname", "cust_lastname", "cust_marital_status", "cust_gndr"]),
        "check_product_padding": lambda: Q.check_padding(
            silver.products, ["prd_nm", "prd_line"], keep=["prd_id", "prd_key", "prd_nm", "prd_line"]),
        "check_category_padding": lambda: Q.check_padding(raw.categories, ["cat", "subcat", "maintenace"]),
        "check_product_cost": lambda: Q.check_product_cost(silver.products),
        "check_product_dates": lambda: Q.check_product_dates(silver.products),
        "check_zero_dates": lambda: Q.check_zero_dates(raw.sales),
        "check_int_dates": lambda: Q.check_int_dates(raw.sales),
        "check_ship_after_order": lambda: Q.check_ship_after_order(silver.sales),
        "check_birthdates": lambda: Q.check_birthdates(raw.demographics, as_of),
        "check_measures": lambda: Q.check_measures(raw.sales),
        "check_erp_duplicate_ids": lambda: Q.check_erp_duplicate_ids(silver.demographics, silver.locations),
        "check_orphan_sales": lambda: Q.check_orphan_sales(silver.sales, gold.customers, gold.products),
    }


def quality_check_run(spark: SparkSession, bronze: Bronze, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run every check on one build, keep each check's offending rows, and count them."""
    wh = Warehouse(spark, root)
    run_id = wh.new_run_id()
    write_silver(wh, run_id, bronze, as_of)
    silver = wh.silver(run_id)
    write_gold(wh, run_id, silver)
    gold = wh.gold(run_id)
    rows = [(name, wh.write(run_id, "quality", name, check))
            for name, check in quality_checks(silver, gold, bronze, as_of).items()]
    wh.publish(run_id, ["silver", "gold", "quality"])
    return _result(rows, ["check_name", "violations"], spark)


def ingest_sales_quarantine(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Load a sales extract, a file or a folder of part files, setting aside lines that cannot be typed instead of failing.

    Good lines go to the bronze sales table unchanged; bad lines, with their
    line number, text and reason, go to a quarantine table.  Returns the
    quarantined lines.
    """
    wh = Warehouse(spark, root)
    run_id = wh.new_run_id()
    # Read the text once, and parse it once into a staging table of this run; both outputs read that.
    wh.write(run_id, "staging", "sales_lines", lambda: text_lines(spark, csv_path))
    wh.write(run_id, "staging", "crm_sales_details",
             lambda: split_typed(numbered_lines(wh.read("staging", "sales_lines", run_id)), "crm_sales_details"))
    parsed = wh.read("staging", "crm_sales_details", run_id)
    cols = [f for f in parsed.columns if f not in ("line_number", "raw_line", "reason")]
    wh.write(run_id, "quarantine", "crm_sales_details",
             lambda: parsed.where(F.col("reason").isNotNull()).select("line_number", "raw_line", "reason"))
    wh.write(run_id, "bronze", "crm_sales_details", lambda: parsed.where(F.col("reason").isNull()).select(*cols))
    wh.commit(run_id, ["quarantine", "bronze.crm_sales_details"])
    return wh.read("quarantine", "crm_sales_details", run_id).select("line_number", "raw_line")
