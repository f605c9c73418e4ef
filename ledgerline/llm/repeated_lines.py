"""Lines that many documents repeat, found with levelled sorted runs of line hashes.

Documents come in batches, from the largest ids down.  A run holds the lines of
one batch as 128-bit hashes, sorted, each with the number of documents that hold
it.  A new batch is merge-joined with the runs before it: a line that none of them
knows stays in the batch's largest document that holds it.  Then the batch adds a
run of its own.  As soon as a level has ``FANOUT`` runs, they are merged into one
of the next level, so few runs are read however many batches there were.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.session import work_root

LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
BATCHES = 8
FANOUT = 4
# A line held by at least this share of all rows of lines is joined by broadcast;
# there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 1 / 4096

BLANKS = " \t\n\x0b\f\r"
KEY = ["hash1", "hash2"]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Sorted runs of line hashes: ``hash1, hash2, documents, keeper`` (null where an earlier run has it)."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout, self.levels = fanout, [[]]

    def merged(self) -> DataFrame | None:
        """Every line seen so far, once; None before the first batch."""
        return _merged([run for level in self.levels for run in level])

    def add(self, lines: DataFrame) -> None:
        """Add a batch's ``doc_id, hash1, hash2``; no document may lie in two batches, and ids must fall from batch to batch."""
        own = lines.groupBy(*KEY).agg((F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("long"))).alias("documents"), F.max("doc_id").alias("keeper"))
        before = self.merged()
        if before is not None:
            known = before.select(*KEY, F.lit(True).alias("known"))
            own = own.join(known.hint("merge"), KEY, "left").select(*KEY, "documents", F.when(F.col("known").isNull(), F.col("keeper")).alias("keeper"))
        self.levels[0].append(_run(own))
        for i, level in enumerate(self.levels):
            if len(level) == self.fanout:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(_run(_merged(level)))
                self.levels[i] = []


def _run(lines: DataFrame) -> DataFrame:
    return stored(lines.sortWithinPartitions(*KEY), "line-run")


def _merged(runs: list[DataFrame]) -> DataFrame | None:
    if not runs:
        return None
    return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def _long_lines(documents: DataFrame, least_length: int) -> DataFrame:
    """Lines long enough to count, by document, text and place."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("place", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.length("line") >= least_length)
    key = F.translate("line", CAPITALS, SMALL)
    return trimmed.select("doc_id", "text_hash", "place", F.xxhash64(key).alias("hash1"), F.xxhash64(F.lit(1), key).alias("hash2"))


def repeated_lines(documents: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Lines to drop: ``doc_id, text_hash, place`` (from 0), given ``doc_id`` (an integer) and ``text``.

    Lines are alike if they are equal without blanks at their ends and without
    regard to the case of A to Z.  Those of at least ``least_length`` characters
    in at least ``least_documents`` documents go, except from the largest
    ``doc_id`` that holds them.  Rows with the same id count as one document;
    rows without an id count as one, too, that comes before all others.
    """
    spark = documents.sparkSession
    cuts = documents.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = F.lit(0) if not cuts else sum((F.coalesce(F.col("doc_id") > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    lines = _long_lines(documents, least_length).withColumn("batch", batch)
    path = f"{work_root(spark, 'llm')}/lines-{uuid.uuid4().hex}"
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    runs = LineRuns()
    for i in range(len(set(cuts)), -1, -1):
        runs.add(lines.where(F.col("batch") == i).select("doc_id", *KEY))
    repeated = stored(runs.merged().where(F.col("documents") >= least_documents), "repeated-lines")
    hot = repeated.where(F.col("documents") >= lines.count() * HOT_SHARE)
    other = F.coalesce(F.col("doc_id") != F.col("keeper"), F.lit(True))
    rare = lines.join(F.broadcast(hot.select(*KEY)), KEY, "left_anti").join(repeated, KEY)
    return lines.join(F.broadcast(hot), KEY).union(rare.select(*lines.join(hot, KEY).columns)).where(other).select("doc_id", "text_hash", "place")


def without_repeated_lines(documents: DataFrame, **limits) -> DataFrame:
    """Documents without the lines that :func:`repeated_lines` names, all other columns as given.

    Adds ``lines_before`` and ``lines_dropped``.  The lines that stay are joined by
    newlines; a null text becomes empty.  The given columns may have any names.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    dropped = repeated_lines(documents.select("doc_id", "text"), **limits).groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))
    keyed = documents.select(row, F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    joined = keyed.join(dropped, keyed["_id"].eqNullSafe(dropped["doc_id"]) & (keyed["_hash"] == dropped["text_hash"]), "left")
    lines = split_lines(F.col("row.text"))
    # array_except is linear, so very long documents do no harm.
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places")
    text = F.when(F.col("places").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    kept = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c not in ("lines_before", "lines_dropped")]
    return joined.select(*kept, F.size(lines).cast("long").alias("lines_before"), F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("lines_dropped"))


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For each row of ``documents``, its lines, how many were dropped, and a digest of the text that is left."""
    clean = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return clean.select("doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
