"""CSV extracts, warehouse publication, failure handling and quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import warehouse as W
from ledgerline.sources.tables import BRONZE_TABLES, GOLD_SCHEMAS, SILVER_SCHEMAS, read_table
from tests.helpers import spark_bag

WRITE = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false"}


def write_extracts(spark, src, out):
    for t in BRONZE_TABLES:
        read_table(spark, src, t).coalesce(1).write.mode("overwrite").options(**WRITE).csv(f"{out}/{t}.csv")
    return out


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
GOOD = 'SO1,P-1,7,20200101,20200108,20200113,20.0,2,10.0'


def test_refresh_fails_whole_and_keeps_previous_run(spark, sf_small, tmp_path):
    src = write_extracts(spark, sf_small, str(tmp_path / "good"))
    root = str(tmp_path / "wh")
    first = {(r.layer, r.table_name): r.row_count for r in W.warehouse_refresh(spark, src, root).collect()}
    assert len(first) == 15
    before = spark_bag(W.Warehouse(spark, root).read("gold", "fact_sales"), drop=("customer_key", "product_key"))

    # Same extracts, but the sales file gets a value that is not a number.
    bad = write_extracts(spark, sf_small, str(tmp_path / "bad"))
    _write_lines(f"{bad}/crm_sales_details.csv/bad.csv", [HEADER, 'SO1,P-1,seven,20200101,0,0,1.0,1,1.0'])
    with pytest.raises(Exception):
        W.load_audit(spark, bad, root)
    wh = W.Warehouse(spark, root)
    audit = wh.audit().where(F.col("status") == "failed").collect()
    assert len(audit) == 1 and audit[0].table_name == "crm_sales_details" and audit[0].error
    after = spark_bag(wh.read("gold", "fact_sales"), drop=("customer_key", "product_key"))
    assert after == before

    # An over-long string fails the same way.
    long = write_extracts(spark, sf_small, str(tmp_path / "long"))
    _write_lines(f"{long}/erp_loc_a101.csv/long.csv", ["cid,cntry", "AC1," + "x" * 51])
    with pytest.raises(Exception):
        W.load_bronze(spark, long, root)

    # A rerun on the good extracts gives the same tables.
    W.warehouse_refresh(spark, src, root)
    again = spark_bag(W.Warehouse(spark, root).read("gold", "fact_sales"), drop=("customer_key", "product_key"))
    assert again == before


def test_every_fact_key_exists_in_its_dimensions(spark, sf_odd, tmp_path):
    from ledgerline.catalog import silver_from
    root = str(tmp_path / "wh")
    W.publish_gold(spark, silver_from(spark, sf_odd), root)
    g = W.Warehouse(spark, root).gold()
    assert g.fact.join(g.customers, "customer_key", "left_anti").where(F.col("customer_key").isNotNull()).count() == 0
    assert g.fact.join(g.products, "product_key", "left_anti").where(F.col("product_key").isNotNull()).count() == 0


def test_sql_reads_the_gold_tables_of_the_newest_run(spark, sf_odd, tmp_path):
    from ledgerline.catalog import silver_from
    silver, root = silver_from(spark, sf_odd), str(tmp_path / "wh")
    W.publish_gold(spark, silver, root)
    lines = spark.table("gold.fact_sales").count()
    assert lines == W.Warehouse(spark, root).gold().fact.count() > 0
    wh = W.Warehouse(spark, root)
    W.write_gold(wh, "an unfinished run", silver)
    assert spark.table("gold.fact_sales").count() == lines
    assert spark.sql("""SELECT count(*) FROM gold.fact_sales f LEFT ANTI JOIN gold.dim_customers c USING (customer_key)
                        WHERE customer_key IS NOT NULL""").first()[0] == 0


def test_stored_tables_have_their_declared_schemas(spark, sf_odd):
    from ledgerline.catalog import gold_from, silver_from
    types = lambda schema: [(f.name, f.dataType) for f in schema]
    for name, table in silver_from(spark, sf_odd).by_name().items():
        assert types(table.schema) == types(SILVER_SCHEMAS[name])
    gold = gold_from(spark, sf_odd)
    for name, table in (("dim_customers", gold.customers), ("dim_products", gold.products), ("fact_sales", gold.fact)):
        assert types(table.schema) == types(GOLD_SCHEMAS[name])


def test_an_extract_in_parts_is_numbered_through(spark, tmp_path):
    # Made-up sales lines for the test, two of them deliberately broken.
    bad = ["SO2,P-1,7,x,0,0,1.0,1,1.0", "SO3,P-1,7"]
    folder = tmp_path / "sales.csv"
    folder.mkdir()
    for i, lines in enumerate([[HEADER], [HEADER, GOOD, bad[0]], [HEADER], [HEADER, GOOD, GOOD, bad[1]]]):
        _write_lines(str(folder / f"part-0000{i}.csv"), lines)
    out = W.ingest_sales_quarantine(spark, str(folder), str(tmp_path / "wh"))
    assert sorted((r.line_number, r.raw_line) for r in out.collect()) == [(3, bad[0]), (6, bad[1])]
    assert W.Warehouse(spark, str(tmp_path / "wh")).read("bronze", "crm_sales_details").count() == 3


def test_a_missing_extract_leaves_one_failed_audit_row(spark, tmp_path):
    import pytest
    with pytest.raises(Exception, match="crm_cust_info"):
        W.load_bronze(spark, str(tmp_path / "nowhere"), str(tmp_path / "wh"))
    rows = W.Warehouse(spark, str(tmp_path / "wh")).audit().collect()
    assert [(r.table_name, r.status) for r in rows] == [("crm_cust_info", "failed")] and "nowhere" in rows[0].error


def test_catalog_counts_what_readers_find(spark, sf_odd, tmp_path):
    root = str(tmp_path / "wh")
    W.warehouse_refresh(spark, write_extracts(spark, sf_odd, str(tmp_path / "x")), root)
    found = W.data_catalog(spark).collect()
    wh = W.Warehouse(spark, root)
    for layer, tables in W.LAYERS.items():
        for table, schema in tables.items():
            rows = [r.asDict() for r in wh.read(layer, table).collect()]
            expected = [(f.name, i, f.dataType.simpleString(), len(rows), sum(r[f.name] is None for r in rows)) for i, f in enumerate(schema, 1)]
            assert sorted((tuple(r[2:]) for r in found if (r.layer, r.table_name) == (layer, table)), key=lambda r: r[1]) == expected

    spark.sql("CREATE OR REPLACE VIEW silver.erp_loc_a101 AS SELECT 1 AS cid")
    with pytest.raises(ValueError, match="silver.erp_loc_a101"):
        W.data_catalog(spark)
    spark.sql("DROP VIEW silver.erp_loc_a101")


def test_tables_are_written_by_functions_short_enough_to_compile(spark, tmp_path):
    key, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(key)
    wh = W.Warehouse(spark, str(tmp_path / "wh"))
    assert wh.write("run", "gold", "numbers", lambda: seen.append(spark.conf.get(key)) or spark.range(3)) == 3
    with pytest.raises(ZeroDivisionError):
        wh.write("run", "gold", "none", lambda: spark.range(1 // 0))
    assert seen == ["8000"] and spark.conf.get(key) == before
