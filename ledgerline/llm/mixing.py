"""Mixing sources to target weights.

The documents of each source are dealt by hash into permuted blocks.  A
source's target fixes its block quota: whole passes over the source, then
blocks in permuted order, the last of them cut inside.  A splitting tree deals
the quotas out: each node halves its range of output shards and draws, source
by source, how many of its blocks go left (a multivariate hypergeometric draw,
so every deal of the blocks is equally likely).  Each shard then takes the next
blocks of each source's permutation and shuffles the documents in them.

Only block totals are ever brought together: at most ``BLOCKS`` rows a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024
SHARDS = 16
SEED = 11
# A cut block is sliced into so many ranges of places, a power of two.
SLICES = 1 << 14
# Each shard is written in parts of about this many words, or in LEAST_PARTS smaller ones.
PART_WORDS, LEAST_PARTS = 20_000_000, 64


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the given values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *parts), 11) / F.lit(float(1 << 53))


def _keys(df: DataFrame) -> DataFrame:
    """Adds the block of a document in its source, and its place in the block."""
    return df.withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(BLOCKS)).cast("int")).withColumn("place", F.xxhash64(F.lit(SEED + 1), "doc_id"))


def source_targets(totals: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """Words that the mix takes from each source.

    ``totals`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, get the weights in turn and share ``total_share`` of all words.
    None gets more than ``most`` times its own; what it can't take is shared by
    the others by weight.  Adds ``source_id`` and ``target``.  One task handles
    this table of one row a source.
    """
    by_name, cheapest = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "source_id")
    everything = Window.partitionBy()
    given = (totals.withColumn("source_id", F.row_number().over(by_name))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_id") - 1) % len(weights) + 1))
             .withColumn("cap", F.col("source_size") * F.lit(float(most))).withColumn("full_at", F.col("cap") / F.col("weight"))
             .withColumn("wanted", F.sum("source_size").over(everything) * total_share))
    # Sources are full in the order of cap / weight; the rest share what the full ones leave.
    left = F.col("wanted") - F.sum("cap").over(cheapest) + F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(cheapest) + F.col("weight")
    given = given.withColumn("per_weight", left / open_weight)
    level = F.min(F.when(F.col("per_weight") <= F.col("full_at"), F.struct("full_at", "source_id", "per_weight"))).over(everything)["per_weight"]
    return given.select("source", "source_id", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def _split(node: Column) -> Column:
    """The two halves of a node, each struct<low, high, quotas>; a node of one shard stays."""
    middle = F.floor((node["low"] + node["high"]) / 2).cast("int")
    total = F.aggregate(node["quotas"], F.lit(0).cast("long"), lambda t, q: t + q["n"])
    goes_left = F.floor(total * (middle - node["low"]) / (node["high"] - node["low"])).cast("long")

    def draw(acc, q):
        """Take the source's blocks from the urn one by one; each goes left by the share still wanted there."""
        def one(urn, i):
            left = _chance(node["low"], node["high"], q["source_id"], i) * urn["inside"] < urn["wanted"]
            return F.struct((urn["wanted"] - left.cast("long")).alias("wanted"), (urn["inside"] - 1).alias("inside"))

        urn = F.struct(acc["wanted"].alias("wanted"), acc["inside"].alias("inside"))
        after = F.aggregate(F.when(q["n"] > 0, F.sequence(F.lit(1).cast("long"), q["n"])).otherwise(F.array().cast("array<bigint>")), urn, one)
        return F.struct(after["wanted"].alias("wanted"), after["inside"].alias("inside"), F.array_append(
            acc["quotas"], F.struct(q["source_id"].alias("source_id"), (acc["wanted"] - after["wanted"]).alias("n"))).alias("quotas"))

    start = F.struct(goes_left.alias("wanted"), total.alias("inside"), F.array().cast("array<struct<source_id:int,n:bigint>>").alias("quotas"))
    left = F.aggregate(node["quotas"], start, draw, lambda acc: acc["quotas"])
    halves = F.transform(F.array(left), lambda drawn: F.array(
        F.struct(node["low"].alias("low"), middle.alias("high"), drawn.alias("quotas")),
        F.struct(middle.alias("low"), node["high"].alias("high"), F.zip_with(node["quotas"], drawn, lambda a, b: F.struct(a["source_id"].alias("source_id"), (a["n"] - b["n"]).alias("n"))).alias("quotas"))))
    return F.when(node["high"] - node["low"] > 1, F.element_at(halves, 1)).otherwise(F.array(node))


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal block quotas (``source_id, n``) among shards: ``shard, source_id, n``, with exact sums."""
    root = quotas.select(F.struct(F.col("source_id").cast("int").alias("source_id"), F.col("n").cast("long").alias("n")).alias("q")).agg(F.array_sort(F.collect_list("q")).alias("quotas"))
    nodes = root.select(F.struct(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas").alias("node"))
    for _ in range((shards - 1).bit_length()):
        nodes = nodes.select(F.explode(_split(F.col("node"))).alias("node"))
    return nodes.select(F.col("node.low").alias("shard"), F.explode("node.quotas").alias("q")).select("shard", "q.source_id", "q.n")


def last_places(cut: DataFrame) -> DataFrame:
    """Where to stop in the one cut block of each source: ``source_id, upto``.

    ``cut`` has ``source_id, place, size`` and ``room``, the words wanted of the
    block.  Documents are taken by place until half of the next would be too much.
    The block is sliced by place first, and only the slice in which it ends is
    sorted, so no task sorts more than ``1 / SLICES`` of a block.
    """
    slices = cut.withColumn("slice", F.shiftright("place", 64 - SLICES.bit_length() + 1))
    by_slice = Window.partitionBy("source_id").orderBy("slice")
    ends = (slices.groupBy("source_id", "room", "slice").agg(F.sum("size").alias("words"), F.max("place").alias("top"))
            .withColumn("before", F.sum("words").over(by_slice) - F.col("words")).withColumn("prior", F.lag("top").over(by_slice))
            .where("before <= room").groupBy("source_id").agg(F.max(F.struct("slice", "before", "prior")).alias("end"))
            .select("source_id", "end.*"))
    places = (slices.join(F.broadcast(ends), ["source_id", "slice"]).groupBy("source_id", "room", "before", "prior", "place")
              .agg(F.sum("size").alias("words"), F.min("size").alias("least")))
    ahead = F.col("before") + F.sum("words").over(Window.partitionBy("source_id").orderBy("place")) - F.col("words")
    taken = places.withColumn("taken", ahead + F.col("least") / 2 <= F.col("room"))
    return (taken.groupBy("source_id").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.max("prior")).alias("upto"))
            .where("upto IS NOT NULL"))


def block_draws(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0, shards: int = SHARDS) -> DataFrame:
    """What the mix takes from each block.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  Returns ``source, block,
    source_size, target`` and ``draws``, array<struct<shard, upto>>: one entry
    for each time the block is taken; ``upto`` is null for the whole block, or
    the last ``place`` taken of it.
    """
    docs = _keys(sized)
    blocks = stored(docs.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = stored(source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, most), "targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    permuted = Window.partitionBy("source_id").orderBy(_chance(F.col("source_id"), F.col("block")), "block")
    blocks = (blocks.join(F.broadcast(targets.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("passes", passes.cast("int")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
              .withColumn("before", F.sum("words").over(permuted) - F.col("words"))
              .withColumn("cut", (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
              .withColumn("whole", F.col("passes") + (F.col("before") + F.col("words") <= F.col("rest")).cast("int")))
    blocks = stored(blocks, "block-plan")
    cut = blocks.where("cut").select(F.col("source").alias("s"), F.col("block").alias("b"), "source_id", (F.col("rest") - F.col("before")).alias("room"))
    inside = docs.withColumnRenamed("source", "_source").join(F.broadcast(cut), F.col("_source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    upto = last_places(inside)
    blocks = blocks.join(F.broadcast(upto), "source_id", "left")
    times = F.array_repeat(F.lit(None).cast("long"), F.col("whole"))
    entries = F.when(F.col("cut") & F.col("upto").isNotNull(), F.array_append(times, F.col("upto"))).otherwise(times)
    entries = blocks.select("source_id", "block", F.posexplode(entries).alias("copy", "upto"))
    entries = stored(entries.withColumn("turn", F.row_number().over(Window.partitionBy("source_id").orderBy("copy", _chance(F.lit(1), F.col("source_id"), F.col("block")), "block"))), "entries")
    quotas = shard_quotas(entries.groupBy("source_id").agg(F.count("*").alias("n")), shards)
    quotas = quotas.withColumn("last", F.sum("n").over(Window.partitionBy("source_id").orderBy("shard"))).where(F.col("n") > 0)
    dealt = (entries.join(F.broadcast(quotas), "source_id").where((F.col("turn") <= F.col("last")) & (F.col("turn") > F.col("last") - F.col("n")))
             .groupBy("source_id", "block").agg(F.sort_array(F.collect_list(F.struct("shard", "upto"))).alias("draws")))
    none = F.array().cast("array<struct<shard:int,upto:bigint>>")
    return blocks.join(dealt, ["source_id", "block"], "left").select("source", "block", "source_size", "target", F.coalesce("draws", none).alias("draws"))


def _with_draws(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """Adds ``shards``: the output shard of each copy of a document."""
    plan = draws.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "source_size", "target", "draws")
    joined = _keys(docs).join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    own = F.filter("draws", lambda d: d["upto"].isNull() | (F.col("place") <= d["upto"]))
    return joined.withColumn("shards", F.transform(own, lambda d: d["shard"])).drop("_source", "_block", "draws", "block")


def sizes(documents: DataFrame) -> DataFrame:
    """Words of each document; null text has none."""
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixed_rows(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus as ``given``, a struct of the given columns, and ``shard``, one row for each copy taken.

    Rows are sorted by shard and, in it, by a random order.  Documents without
    words are taken with their block.  Options are those of :func:`block_draws`.
    """
    sized = stored(sizes(documents), "sizes")
    draws = block_draws(sized, **options)
    words = sized.agg(F.sum("size")).first()[0] or 0
    parts = max(LEAST_PARTS, words // (PART_WORDS * options.get("shards", SHARDS)))
    keyed = _with_draws(documents.select(F.struct("*").alias("given"), "doc_id", "source"), draws)
    copies = keyed.select("given", "place", F.posexplode("shards").alias("copy", "shard")).withColumn("order", F.xxhash64(F.lit(SEED), "place", "copy"))
    return copies.repartition("shard", F.pmod("order", F.lit(parts))).sortWithinPartitions("shard", "order").select("given", "shard")


def mix(documents: DataFrame, **options) -> DataFrame:
    """The rows of :func:`mixed_rows` with their columns; a column ``shard`` in the input is replaced."""
    return mixed_rows(documents, **options).select(*[F.col("given").getField(c).alias(c) for c in documents.columns if c != "shard"], "shard")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words the mix takes from it."""
    sized = stored(sizes(spark.read.parquet(f"{folder}/documents.parquet")), "sizes")
    return _with_draws(sized, block_draws(sized)).select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")
