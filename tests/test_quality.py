"""Quality checks, lookups and dimensions over small made-up tables with answers worked out by hand."""

import datetime as dt
from collections import Counter

import pytest
from ledgerline.plans import quality as Q
from ledgerline.plans import silver as S
from ledgerline.sources.tables import BRONZE_SCHEMAS, SILVER_SCHEMAS

D = dt.date
DAY = D(2024, 5, 1)


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def table(spark):
    def build(name, rows, silver=False):
        """Rows as dicts of the columns that matter; the others are NULL."""
        schema = (SILVER_SCHEMAS if silver else BRONZE_SCHEMAS)[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    return build


def line(number, order=20240501, ship=20240502, due=20240503, sales=6.0, quantity=2, price=3.0):
    return {"sls_ord_num": number, "sls_prd_key": "P", "sls_cust_id": 1, "sls_order_dt": order, "sls_ship_dt": ship, "sls_due_dt": due,
            "sls_sales": sales, "sls_quantity": quantity, "sls_price": price}


def test_keys_that_are_repeated_or_missing(spark):
    assert bag(Q.check_key(spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long"), "id")) == Counter([(2, 2), (None, 1)])


def test_padded_values(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, " a", "b"), (3, "a", "b "), (4, "", "a b"), (4, " ", None)], "id int, x string, y string")
    assert bag(Q.check_padding(rows, ["x", "y"], keep=["id"])) == Counter([(2,), (3,), (4,)])


def test_code_values(table):
    customers = table("crm_cust_info", [{"cust_marital_status": "Single", "cust_gndr": "Male"}, {"cust_marital_status": "Single", "cust_gndr": None}], silver=True)
    products, categories = table("crm_prd_info", [{"prd_line": "Road"}] * 2, silver=True), table("erp_px_cat_g1v2", [{"maintenace": "Yes"}, {"maintenace": "Yes "}])
    assert bag(Q.profile_code_values(customers, products, categories)) == Counter([
        ("cust_marital_status", "Single"), ("cust_gndr", "Male"), ("cust_gndr", None), ("prd_line", "Road"), ("maintenace", "Yes"), ("maintenace", "Yes ")])


def test_product_cost_and_dates(table):
    rows = [{"prd_id": 1, "prd_cost": 0.0, "prd_start_date": DAY, "prd_end_date": DAY}, {"prd_id": 2, "prd_cost": -1.0, "prd_start_date": DAY},
            {"prd_id": 3, "prd_start_date": DAY, "prd_end_date": D(2024, 4, 30)}, {"prd_id": 3, "prd_cost": 1.0, "prd_end_date": DAY}]
    products = table("crm_prd_info", rows, silver=True)
    assert bag(Q.check_product_cost(products)) == Counter([(2, None, -1.0), (3, None, None)])
    assert bag(Q.check_product_dates(products)) == Counter([(3, None, DAY, D(2024, 4, 30))])


def test_dates_of_sales_lines(table):
    sales = table("crm_sales_details", [line("ok"), line("zero", order=0), line("none", None, None, None), line("bad", order=20240231, ship=202405, due=20510101), line("zero", due=0)])
    assert bag(Q.check_zero_dates(sales)) == Counter([("zero", 0, 20240502, 20240503), ("zero", 20240501, 20240502, 0)])
    assert bag(Q.check_int_dates(sales)) == Counter([("bad", "sls_order_dt", 20240231), ("bad", "sls_ship_dt", 202405), ("bad", "sls_due_dt", 20510101)])
    early = table("crm_sales_details", [line("same", ship=20240501), line("ship", ship=20240430), line("due", due=20240430, ship=None), line("none", order=None)])
    assert {r.sls_ord_num for r in Q.check_ship_after_order(S.silver_sales(early)).collect()} == {"ship", "due"}


def test_measures_of_sales_lines(table):
    wrong = [line("sales", sales=7.0), line("null", price=None), line("zero", sales=0.0, quantity=0), line("minus", sales=-6.0, price=-3.0)]
    found = Q.check_measures(table("crm_sales_details", [line("ok"), *wrong, wrong[0]]))
    assert Counter(r.sls_ord_num for r in found.collect()) == Counter(["sales", "sales", "null", "zero", "minus"])


def test_next_versions(table):
    versions = [(1, "A", DAY), (2, "A", D(2023, 1, 1)), (3, "A", None), (4, "B", DAY), (5, "A", DAY)]
    rows = table("crm_prd_info", [dict(zip(("prd_id", "prd_key", "prd_start_date"), v, strict=True)) for v in versions])
    assert {r.prd_id: r.next_start_date for r in Q.profile_next_start(rows).collect()} == {3: D(2023, 1, 1), 2: DAY, 1: DAY, 5: None, 4: None}


def test_demographics_and_locations(table):
    people = table("erp_cust_az12", [{"cid": "a", "bdate": "2025-01-01", "gen": " f "}, {"cid": "b", "bdate": "2025-01-02", "gen": "x"}, {"cid": "c", "bdate": "1924-12-31"},
                                     {"cid": "d", "bdate": "1925-01-01", "gen": "MALE"}, {"cid": "e", "bdate": "01.02.1990"}, {"cid": "NASA1"}, {"cid": "A1"}])
    assert bag(Q.profile_gender_mapping(people)) == Counter([(" f ", "Female"), ("x", "Unknown"), ("MALE", "Male"), *[(None, "Unknown")] * 4])
    assert bag(Q.check_birthdates(people)) == Counter([("b", "2025-01-02", "future"), ("c", "1924-12-31", "too_old"), ("e", "01.02.1990", "unreadable")])
    places = table("erp_loc_a101", [{"cid": "A-1-", "cntry": " DE"}, {"cid": "A1", "cntry": "USA"}, {"cid": None, "cntry": " "}, {"cid": "-", "cntry": " France"}])
    clean = S.silver_locations(places, DAY)
    assert bag(clean) == Counter([("A1", "Germany", DAY), ("A1", "United States", DAY), (None, "Unknown", DAY), ("", " France", DAY)])
    assert bag(Q.check_erp_duplicate_ids(S.silver_demographics(people), clean)) == Counter([("demographics", "A1", 2), ("locations", "A1", 2)])


def test_categories_are_only_stamped(table):
    rows = [{"id": "A_B", "cat": " Bikes", "subcat": None, "maintenace": "Yes "}] * 2
    assert bag(S.silver_categories(table("erp_px_cat_g1v2", rows), DAY)) == Counter([("A_B", " Bikes", None, "Yes ", DAY)] * 2)


def test_lines_and_customers_without_a_match(spark, table):
    sales = table("crm_sales_details", [{"sls_ord_num": n, "sls_cust_id": c, "sls_prd_key": p} for n, c, p in [("a", 1, "P"), ("b", 2, "P"), ("c", 1, None), ("d", None, "Q"), ("b", 2, "P")]], silver=True)
    customers, products = spark.createDataFrame([(1,), (1,), (None,)], "customer_id long"), spark.createDataFrame([("P",)], "product_number string")
    assert bag(Q.check_orphan_sales(sales, customers, products)) == Counter([("b", 2, "P", "customer")] * 2 + [("c", 1, None, "product"), ("d", None, "Q", "both")])
    people = table("crm_cust_info", [{"cust_id": 1, "cust_key": "A"}, {"cust_id": 2, "cust_key": "B"}, {"cust_id": 3}], silver=True)
    found = Q.check_unmatched_customers(people, table("erp_cust_az12", [{"cid": "A"}, {"cid": "B"}], True), table("erp_loc_a101", [{"cid": "A"}], True))
    assert bag(found) == Counter([(2, "B", False, True), (3, None, True, True)])
