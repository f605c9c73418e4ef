"""Joins that spread hot keys over many tasks by salting.

When one key holds a large share of the rows of the big side, a shuffle join
sends all of them to one task.  Hot keys are estimated from a sample with
their share of the rows.  Each row of a hot key gets a salt, a hash of the
row's own columns modulo that key's salt count, chosen so the key is spread
over about ``share x shuffle partitions`` tasks; the other side's rows for
that key are repeated once per salt.  Other keys keep salt 0.  The join runs
on (key, salt) in a single pass over both sides, and the result is the same
as the plain join whatever keys are deemed hot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows without a key are spread over this many salts.
NULL_SALTS = 4096


def hot_keys(df: DataFrame, keys: list[str], min_share: float = 0.01, fraction: float = 0.01,
             seed: int = 29) -> dict[str, dict]:
    """Per key column: the values estimated to hold at least ``min_share`` of
    the rows with a non-NULL value there, with their share.

    One pass over a seeded sample serves every column.  At most
    ``1 / min_share`` values per column can qualify, so what reaches the
    driver is bounded by the parameter, not by the data.
    """
    most = math.ceil(1 / min_share)
    top = [F.call_function("approx_top_k", F.col(k), F.lit(most + 1), F.lit(100 * most)).alias(f"top{i}")
           for i, k in enumerate(keys)]
    found = df.select(*keys).sample(False, fraction, seed).agg(*[F.count(k).alias(f"n{i}") for i, k in enumerate(keys)], *top).first()
    return {k: {t["item"]: t["count"] / found[f"n{i}"] for t in found[f"top{i}"] or []
                if t["item"] is not None and t["count"] >= min_share * found[f"n{i}"]}
            for i, k in enumerate(keys)}


def salt_counts(hot: dict, partitions: int) -> dict:
    """Salts per hot key: enough that each salt holds about one partition's share."""
    return {k: max(2, math.ceil(share * partitions)) for k, share in hot.items()}


def left_join_salted(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     salts: dict, spread_by: list[str] | None = None) -> tuple[DataFrame, DataFrame, Column]:
    """Prepare ``left LEFT JOIN right ON left_key = right_key`` with hot keys salted.

    Returns the salted left and right frames and the join condition.  Rows with
    a NULL key match nothing and are spread freely.  The same join runs whether
    or not any key is hot.  Salts come from the left columns ``spread_by`` (all,
    if not given), so a few varied ones keep the others out of the scan.
    """
    lk, rk = F.col(left_key), F.col(right_key)
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])

    def salts_of(key: Column, kind) -> Column:
        if not salts:
            return F.lit(None).cast("int")
        return F.create_map(*[x for k, v in salts.items() for x in (F.lit(k).cast(kind), F.lit(v))])[key]

    spread = F.when(lk.isNull(), F.pmod(row_hash, F.lit(NULL_SALTS))).otherwise(
        F.coalesce(F.pmod(row_hash, salts_of(lk, left.schema[left_key].dataType)), F.lit(0)))
    ls = left.withColumn("_lsalt", spread.cast("int"))
    copies = F.when(rk.isNotNull(), salts_of(rk, right.schema[right_key].dataType))
    rs = right.withColumn("_rsalt", F.explode(F.sequence(F.lit(0), F.coalesce(copies, F.lit(1)) - 1)))
    return ls, rs, (lk == rk) & (F.col("_lsalt") == F.col("_rsalt"))
