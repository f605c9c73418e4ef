"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors and rows are packed into blocks of vectors, and each task multiplies one
block of anchors with one block of rows.  It passes on only what can matter: an
anchor's best rows of its own label, and then the best rows of other labels under
each of those positives.  These pairs are shuffled by anchor and sorted by falling
score.  One pass over the sorted rows opens a window at each positive and gives
out the negatives that fall into it, so no anchor is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.search import products
from ledgerline.llm.storage import stored

ANCHOR_ROWS, BLOCK_ROWS = 512, 4096
BLOCK = "pack bigint, ids binary, labels binary, matrix binary, width int"
PAIR = "pack bigint, place int, anchor_id bigint, score bigint, negative boolean, vec_id bigint"


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Groups of at most ``size`` rows as ids, labels and one matrix of 64-bit integers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lengths = np.asarray(part["vector"].value_lengths())
                matrix = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(part["vector"].flatten())
                yield pa.RecordBatch.from_pydict({
                    "pack": part["row"][:1], "ids": [np.asarray(part["vec_id"]).tobytes()], "labels": [np.asarray(part["label"]).tobytes()],
                    "matrix": [matrix.tobytes()], "width": pa.array([matrix.shape[1]], pa.int32())})

    return rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "vector").mapInArrow(pack, BLOCK)


def _scores(row: dict) -> tuple[np.ndarray, ...]:
    """Ids and labels of a pair of blocks, and the scores of every anchor with every row."""
    read = lambda name: np.frombuffer(row[name], np.int64)
    matrix = lambda side: read(f"{side}matrix").reshape(-1, row[f"{side}width"]) if row[f"{side}width"] else np.zeros((len(read(f"{side}ids")), 0), np.int64)
    return read("ids"), read("labels"), read("row_ids"), read("row_labels"), products(matrix(""), matrix("row_"))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    place = np.arange(len(scores))
    if len(scores) > k:
        place = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return place[np.lexsort((ids[place], -scores[place]))[:k]]


def _pairs(pack: int, negative: bool, found: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Arrow rows from (place, anchor id, scores, ids) of each anchor."""
    if found:
        sizes = [len(f[2]) for f in found]
        yield pa.RecordBatch.from_pydict({
            "pack": np.full(sum(sizes), pack), "place": np.repeat([f[0] for f in found], sizes).astype(np.int32),
            "anchor_id": np.repeat([f[1] for f in found], sizes), "score": np.concatenate([f[2] for f in found]),
            "negative": np.full(sum(sizes), negative), "vec_id": np.concatenate([f[3] for f in found])})


def _positives(k: int):
    """Each anchor's best rows of its own label in one block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, found = batch.slice(i, 1).to_pylist()[0], []
                anchors, kinds, ids, labels, scores = _scores(row)
                for place, (anchor, kind) in enumerate(zip(anchors, kinds, strict=True)):
                    own = np.flatnonzero((labels == kind) & (ids != anchor))
                    best = own[_best(scores[place, own], ids[own], k)]
                    found.append((place, anchor, scores[place, best], ids[best]))
                yield from _pairs(row["pack"], False, found)
    return find


def _negatives(k: int, least: int, most: int):
    """For each positive of each anchor, the best rows of other labels in its window in one block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, found = batch.slice(i, 1).to_pylist()[0], []
                anchors, kinds, ids, labels, scores = _scores(row)
                for window in row["windows"]:
                    place, chosen = window["place"], set()
                    own = scores[place]
                    others = labels != kinds[place]
                    for positive in set(window["scores"]):
                        inside = np.flatnonzero(others & (100 * own >= least * positive) & (100 * own <= most * positive))
                        chosen.update(inside[_best(own[inside], ids[inside], k)].tolist())
                    if chosen:
                        best = np.array(sorted(chosen))
                        found.append((place, anchors[place], own[best], ids[best]))
                yield from _pairs(row["pack"], True, found)
    return find


def _mined(positives: int, negatives: int, least: int, most: int):
    """Walk sorted pairs: positives open windows, and negatives go to all open windows that they fall into."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened, windows = None, 0, []
        for batch in batches:
            out = []
            for pack, place, anchor_id, score, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != (pack, place):
                    anchor, opened, windows = (pack, place), 0, []
                if not negative:
                    if opened < positives:
                        opened += 1
                        windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    if least * window[1] <= 100 * score <= most * window[1]:
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], vec_id, window[1], score))
                # Scores only fall from here on, so a window below its range is done with.
                windows = [w for w in windows if w[2] < negatives and 100 * score >= least * w[1]]
            if out:
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)
    return walk


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels just below.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of integers.
    A negative's score lies between ``least`` and ``most`` percent of the positive's.
    Rows with a null, also inside the vector, take no part; rows with an anchor's own ``vec_id`` are no
    partners of it.  Ties go to the smaller ``vec_id``.  A positive without negatives
    gives no row.  Scores times 100 must fit 64 bits.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    clean = lambda t: t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")).where(usable)
    packs = stored(_packed(clean(anchors), ANCHOR_ROWS), "anchors")
    blocks = stored(_packed(clean(rows), BLOCK_ROWS), "rows")
    blocks = blocks.select(*[F.col(c).alias(f"row_{c}") for c in blocks.columns if c != "pack"])
    # The stated anchors meet all rows, one block with another.
    best = Window.partitionBy("pack", "place").orderBy(F.desc("score"), "vec_id")
    near = packs.crossJoin(blocks).mapInArrow(_positives(positives), PAIR)
    near = stored(near.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives).drop("_rank"), "positives")
    windows = (near.groupBy("pack", "place").agg(F.collect_list("score").alias("scores"))
               .groupBy("pack").agg(F.collect_list(F.struct("place", "scores")).alias("windows")))
    far = packs.join(windows, "pack").crossJoin(blocks).mapInArrow(_negatives(negatives, least, most), PAIR)
    order = ["pack", "place", F.desc("score"), "negative", "vec_id"]
    ordered = near.union(far).repartition("pack", "place").sortWithinPartitions(*order)
    return ordered.mapInArrow(_mined(positives, negatives, least, most), "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")


def mined_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth row of ``embeddings``, in steps of 1/256 a component; each seventh label is shifted, to stand for wrong ones."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.where(finite).select("vec_id", label.alias("label"), steps.alias("vector"))
    return hard_negatives(rows.where("vec_id % 50 = 0"), rows)
