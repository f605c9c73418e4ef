"""Frequent product sets and association rules over orders.

Mining uses Spark's parallel FP-growth, which splits transactions into
conditional databases per frequent item instead of enumerating pairs per
order.  Orders are built with ``collect_set`` per order number; an order
holds a handful of lines, so each set is small.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGED_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


def baskets(lines: DataFrame, order: str, item: str) -> DataFrame:
    """One row per non-NULL order: the set of its distinct non-NULL items."""
    return (lines.where(F.col(order).isNotNull()).groupBy(order)
            .agg(F.collect_set(item).alias("items")))


def _model(orders: DataFrame, min_support: float, min_confidence: float = 0.0):
    """The fitted model.

    Fitting reads the orders several times.  Unless they are cached, it keeps them as
    objects, several times as large as cached columns.  Shuffle partitions
    are not merged, so each task reads its share only.
    """
    conf, orders = orders.sparkSession.conf, orders.select("items").persist()
    before = conf.get(MERGED_PARTITIONS)
    conf.set(MERGED_PARTITIONS, "false")
    try:
        return FPGrowth(itemsCol="items", minSupport=min_support,
                        minConfidence=min_confidence).fit(orders)
    finally:
        conf.set(MERGED_PARTITIONS, before)
        orders.unpersist()


def frequent_itemsets(orders: DataFrame, min_support: float, max_size: int = 3) -> DataFrame:
    """Item sets of 1..max_size items in at least ``min_support`` x N orders.

    ``items`` is sorted ascending; ``order_count`` counts orders holding all of them.
    """
    sets = _model(orders, min_support).freqItemsets
    return (sets.where(F.size("items") <= max_size)
            .select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("order_count")))


def association_rules(orders: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Single-item rules A -> B with support, confidence and lift."""
    rules = _model(orders, min_support, min_confidence).associationRules
    return (rules.where(F.size("antecedent") == 1)
            .select(F.col("antecedent")[0].alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    "support", "confidence", "lift"))
