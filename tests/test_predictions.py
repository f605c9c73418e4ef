"""Return probabilities and recommendations, by what made-up customers plainly do."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F
from ledgerline.plans.retention import return_probability

SALES, PURCHASES = "sls_cust_id long, sls_ord_num string, sls_order_dt date", "customer_id long, product_number string"


def test_regular_customers_return_and_later_lines_change_nothing(spark):
    # Loads in the same session observe what they write.
    spark.range(1).observe(Observation(), F.count("*").alias("rows")).collect()
    rng, rows = random.Random(4), []
    for customer in range(120):
        # Even ones order every month, odd ones about once in two years.
        for month in range(60):
            if customer % 2 == 0 or rng.random() < 0.04:
                rows.append((customer, f"{customer}-{month}", dt.date(2019 + month // 12, month % 12 + 1, rng.randrange(1, 28))))
    rows += [(500, "once", dt.date(2023, 12, 31)), (None, "nobody", dt.date(2023, 1, 1)), (501, "undated", None)]
    later = [(c, f"later{c}", dt.date(2024, 1, 1)) for c in range(0, 700, 3)]
    found = {r[0]: r[1] for r in return_probability(spark.createDataFrame(rows, SALES), "2024-01-01").collect()}
    assert set(found) == {c for c, _, d in rows if d and c is not None}
    assert min(p for c, p in found.items() if c < 120 and c % 2 == 0) > 0.8 and all(0 <= p <= 1 for p in found.values())
    assert max(p for c, p in found.items() if c < 120 and c % 2) < 0.6
    with_later = {r[0]: r[1] for r in return_probability(spark.createDataFrame(rows + later, SALES), "2024-01-01").collect()}
    assert with_later.keys() == found.keys() and all(abs(with_later[c] - p) < 1e-6 for c, p in found.items())


def test_return_probability_without_a_past(spark):
    new = spark.createDataFrame([(1, "a", dt.date(2023, 12, 1))], SALES)
    assert [tuple(r) for r in return_probability(new, "2024-01-01").collect()] == [(1, 0.5)]
    assert return_probability(new, "2020-01-01").collect() == []
