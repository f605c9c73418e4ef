"""The chance that a customer orders again soon.

The model learns from what customers did after the same day of earlier years, so
its season is the one it predicts.  It sees a customer's number of orders, and how
recent and how frequent they were.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF, as_date
from ledgerline.session import work_root

DAYS = 90
RECENT = (180, 730)
REG = 0.03
# Years to learn from; each counts half as much as the one after it.
YEARS = 3


def order_history(orders: DataFrame, days: int = DAYS) -> DataFrame:
    """What each customer had done before a day, as inputs of the model, and whether they ordered after it.

    ``orders`` has ``customer_id, day, orders, cut``, the number of orders by customer and day; the history ends
    before ``cut``, and ``returned`` says if there is an order on the ``days`` days
    from then.  Customers without an order before ``cut`` have no row.
    """
    age = F.datediff("cut", "day")
    within = lambda first, last: F.sum(F.when((age > first) & (age <= last), F.col("orders")).otherwise(0))
    found = orders.groupBy("customer_id", "cut").agg(
        within(0, 1 << 30).alias("orders"), F.min(F.when(age > 0, age)).alias("last"), F.max(age).alias("first"),
        *[within(0, n).alias(f"orders_{n}") for n in RECENT],
        F.max((age <= 0) & (age > -days)).cast("double").alias("returned")).where("orders > 0")
    inputs = [F.log1p("orders"), F.log1p("last"), F.log1p("first"), F.log1p(F.col("orders") * days / (F.col("first") + days)),
              *[F.log1p(f"orders_{n}") for n in RECENT]]
    return found.select("customer_id", "cut", "returned", *[x.cast("double").alias(f"input{i}") for i, x in enumerate(inputs)])


def return_probability(sales: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = DAYS) -> DataFrame:
    """``customer_id, return_probability``: the chance of an order on the ``days`` days from ``as_of``.

    One row for each customer of a cleaned sales line dated before ``as_of``;
    later lines change nothing.  If the customers of earlier years all returned, or
    none did, or there were none, everyone gets their share, drawn towards one half.
    """
    today = F.lit(as_date(as_of))
    # An order counts once, on its first day.
    orders = (sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < today))
              .groupBy(F.col("sls_cust_id").alias("customer_id"), F.col("sls_ord_num").alias("order_number")).agg(F.min("sls_order_dt").alias("day")))
    # Summed by day, the orders of a customer are few enough for one task, however large the account.
    by_day = orders.groupBy("customer_id", "day").agg(F.count("*").alias("orders")).repartition("customer_id")
    history = order_history(by_day.withColumn("cut", F.explode(F.array(*[F.add_months(today, -12 * n) for n in range(YEARS + 1)]))), days)
    # Fitting reads the history many times, so it is written once.
    folder = f"{work_root(sales.sparkSession, 'return-probability')}/{uuid.uuid4().hex}"
    history.write.parquet(folder)
    history = sales.sparkSession.read.schema(history.schema).parquet(folder)
    inputs = VectorAssembler(inputCols=[c for c in history.columns if c.startswith("input")], outputCol="inputs").transform(history)
    past = inputs.where(F.col("cut") < today).withColumn("weight", F.pow(F.lit(0.5), F.year(today) - F.year("cut") - 1))
    present = inputs.where(F.col("cut") == today)
    seen = past.agg(F.count("*").alias("n"), F.coalesce(F.sum("returned"), F.lit(0.0)).alias("returned")).first()
    if not 0 < seen["returned"] < seen["n"]:
        return present.select("customer_id", F.lit((seen["returned"] + 1) / (seen["n"] + 2)).alias("return_probability"))
    model = LogisticRegression(featuresCol="inputs", labelCol="returned", weightCol="weight", regParam=REG).fit(past)
    # A fitted model holds its session, which tasks can't get once any write has been observed; a loaded one does not.
    model.save(f"{folder}-model")
    return LogisticRegressionModel.load(f"{folder}-model").transform(present).select("customer_id", vector_to_array("probability")[1].alias("return_probability"))
