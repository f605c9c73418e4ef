"""People recorded as customers more than once, under different ids.

Two records are one person if their birthdays are equal and their names differ by
two typing errors at most.  Names that close have a form in common once up to two
characters are left out of each.  So records are joined on these shortened forms,
and only pairs that share one are compared, even where a birthday is very common.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleanse import iso_date_text
from ledgerline.session import work_root

ERRORS = 2


def customer_records(customers: DataFrame, dimension: DataFrame) -> DataFrame:
    """``customer_id, first_name, last_name, birthday`` of each cleaned customer, with the earliest birthday of its dimension rows."""
    birthdays = dimension.groupBy("customer_id").agg(F.min(iso_date_text("birthday")).alias("birthday"))
    people = customers.select(F.col("cust_id").alias("customer_id"), F.col("cust_firstname").alias("first_name"), F.col("cust_lastname").alias("last_name"))
    return people.join(birthdays, "customer_id", "left")


def _shortened(names: Column) -> Column:
    """The given names, and each of them with any one character left out."""
    without_one = lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))
    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, without_one))))


def _least_linked(links: DataFrame) -> DataFrame:
    """For each linked id, the least id that links lead to, as ``id, least``.

    Each round takes over the least id of all neighbours, and then that id's own
    least one, so long chains need few rounds.  Its table is written to the shared folder.
    """
    spark, folder = links.sparkSession, f"{work_root(links.sparkSession, 'duplicates')}/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    least, before, step = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("least")), None, 0
    while True:
        least = stored(least, f"round{step}")
        total = least.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return least
        before, step = total, step + 1
        near = both.join(least, both["b"] == least["id"]).groupBy("a").agg(F.min("least").alias("near"))
        nearer = least.join(near, least["id"] == near["a"]).select("id", F.least("least", "near").alias("least"))
        least = nearer.join(nearer.select(F.col("id").alias("least"), F.col("least").alias("next")), "least").select("id", F.col("next").alias("least"))


def similar_pairs(names: DataFrame) -> DataFrame:
    """Pairs of ids, ``a`` below ``b``, from rows of ``id, name, birthday`` that are one person."""
    forms = F.array(F.col("name"))
    for _ in range(ERRORS):
        forms = _shortened(forms)
    # There are many forms, so they travel without the names; these are fetched for the pairs that share a form.
    keyed = names.select("id", F.explode(F.transform(forms, lambda s: F.xxhash64("birthday", s))).alias("form"))
    pairs = keyed.withColumnRenamed("id", "a").join(keyed.withColumnRenamed("id", "b"), "form").where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("id").alias(side), F.struct("birthday", "name").alias(f"{side}_is")), side)
    close = (F.col("a_is.birthday") == F.col("b_is.birthday")) & F.levenshtein("a_is.name", "b_is.name", ERRORS).between(0, ERRORS)
    return pairs.where(close).select("a", "b").distinct()


def duplicate_people(records: DataFrame) -> DataFrame:
    """``customer_id, kept_id`` of every record that matches another; ``kept_id`` is the person's smallest id.

    Takes ``customer_id, first_name, last_name, birthday``.  Case doesn't matter.  A
    record without a birthday or one of the names matches nothing.  Records linked through others are one person.
    """
    known = records.where("customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND birthday IS NOT NULL")
    named = known.select("customer_id", "birthday", F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name"))
    # Records of equal names are one from here on, however many they are.
    names = named.groupBy("birthday", "name").agg(F.min("customer_id").alias("id"), F.count_distinct("customer_id").alias("records"))
    people = names.join(_least_linked(similar_pairs(names)), "id", "left").where("least IS NOT NULL OR records > 1")
    return named.join(people.select("birthday", "name", F.coalesce("least", "id").alias("kept_id")), ["birthday", "name"]).select("customer_id", "kept_id").distinct()
