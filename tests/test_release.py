"""The anonymous release of the sales history, on a small hand-worked table."""

import datetime as dt

from ledgerline import catalog
from ledgerline.plans import release

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales double, sls_quantity int"


def test_release_keeps_every_line(spark, sf_odd, tmp_path):
    lines = catalog.anonymous_sales_release(spark, sf_odd, table=f"{tmp_path}/table", key=f"{tmp_path}/key")
    total = lambda df, amount: df.selectExpr("count(*)", f"cast(round(sum({amount})) as long)").first()
    assert total(lines, "sales_amount") == total(catalog.silver_sales(spark, sf_odd), "sls_sales")
    assert spark.read.parquet(f"{tmp_path}/table").count() == lines.count()
