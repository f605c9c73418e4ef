"""Exact top-k search by inner product, one block of vectors at a time.

Vectors are sorted so that alike ones are neighbours and cut into blocks.  A
block keeps its vectors together (its forward index) and the largest and least
value of each component.  For a query, the sum over components of the largest
possible product bounds every score in the block.  Each query takes the blocks in
the order of their bounds: first one, then sixteen more, and so on.  After each
turn its k-th score so far has risen, and the search ends when no bound of the
blocks left reaches it, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

BLOCK_ROWS = 1024
PACK_ROWS = 256
# Summaries of so many blocks are laid side by side.
PAGE_BLOCKS = 256
# Each turn of a search takes so many times the blocks of the one before; each reads all summaries again.
GROWTH = 16
# Packs, pages and blocks are matrices, so few go to Python at once.
MATRICES = 16
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "pack bigint, place int, query_id bigint, vec_id bigint, score bigint"
PACKED = "pack bigint, ids binary, matrix binary, width int, most binary, least binary"


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of ``vec_id`` and ``vector`` in groups of at most ``size``, as matrices of 64-bit integers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors = part["vector"]
                lengths = np.asarray(vectors.value_lengths())
                width = int(lengths.max(initial=0))
                matrix = np.zeros((len(lengths), width), np.int64)
                matrix[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
                yield pa.RecordBatch.from_pydict({
                    "pack": part["row"][:1], "ids": [np.asarray(part["vec_id"]).tobytes()], "matrix": [matrix.tobytes()],
                    "width": pa.array([width], pa.int32()), "most": [matrix.max(0).tobytes()], "least": [matrix.min(0).tobytes()]})

    return rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector").mapInArrow(pack, PACKED)


def _read(data: bytes, rows: int | None = None) -> np.ndarray:
    """Stored integers, as a matrix of so many rows if given (empty vectors make rows without columns)."""
    flat = np.frombuffer(data, np.int64)
    return flat if rows is None else flat.reshape(rows, len(flat) // max(rows, 1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices; missing components count as 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of many blocks as two matrices, with the blocks in ascending order."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGE_BLOCKS):
            rows = sorted(batch.slice(start, PAGE_BLOCKS).to_pylist(), key=lambda r: r["block"])
            width = max(r["width"] for r in rows)
            sides = np.zeros((2, len(rows), width), np.int64)
            for i, row in enumerate(rows):
                sides[0, i, : row["width"]], sides[1, i, : row["width"]] = _read(row["most"]), _read(row["least"])
            yield pa.RecordBatch.from_pydict({
                "blocks": [np.array([r["block"] for r in rows], np.int64).tobytes()],
                "most": [sides[0].tobytes()], "least": [sides[1].tobytes()]})


def _next_blocks(count: int):
    """For each open query of a pack, up to ``count`` blocks of a page that come next in its search."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names = _read(row["ids"])
                queries = _read(row["matrix"], len(names))
                whole = ((place, _LOWEST, _HIGHEST, _HIGHEST) for place in range(len(names)))
                begun = row["open"] and ((o["place"], o["kth"], o["bound"], o["block"]) for o in row["open"])
                places, kth, last_bound, last_block = np.array(list(begun or whole), np.int64).T[:, :, None]
                blocks = _read(row["blocks"])
                most, least, own = _read(row["most"], len(blocks)), _read(row["least"], len(blocks)), queries[places[:, 0]]
                bounds = products(np.maximum(own, 0), most) + products(np.minimum(own, 0), least)
                left = (bounds < last_bound) | ((bounds == last_bound) & (blocks < last_block))
                left &= bounds >= kth
                best = np.argsort(np.where(left, bounds, _LOWEST), axis=1, kind="stable")[:, -count:]
                query, at = np.nonzero(np.take_along_axis(left, best, 1))
                block = best[query, at]
                yield pa.RecordBatch.from_pydict({
                    "pack": pa.array(np.full(len(query), row["pack"], np.int64)), "place": pa.array(places[query, 0].astype(np.int32)),
                    "block": pa.array(blocks[block]), "bound": pa.array(bounds[query, block])})
    return choose


def _scored(k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places, ids, names = np.sort(row["places"]), _read(row["block_ids"]), _read(row["ids"])
                queries, names = _read(row["matrix"], len(names))[places], names[places]
                scores = products(queries, _read(row["block_matrix"], len(ids)))
                out = []
                for place, name, own in zip(places, names, scores, strict=True):
                    other = np.flatnonzero(ids != name)
                    own = own[other]
                    if len(own) > k:
                        keep = own >= np.partition(own, -k)[-k]
                        own, other = own[keep], other[keep]
                    best = np.lexsort((ids[other], -own))[:k]
                    out += [(place, name, ids[other[i]], own[i]) for i in best]
                if out:
                    columns = [np.array(c) for c in zip(*out, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(out), row["pack"])), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                                                     ["pack", "place", "query_id", "vec_id", "score"])
    return score


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each query.

    Both tables have ``vec_id`` and ``vector``, an array of integers; scores
    must fit 64 bits.  Rows with nulls, in or for the vector, take no part, and
    a query never finds its own ``vec_id``.  Ties go to the smaller ``vec_id``.
    A query row given twice is answered twice.
    Returns ``query_id, rank, vec_id, score``; fewer than ``k`` candidates give
    fewer rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    clean = lambda t: t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector")).where(usable)
    sizes = F.transform("vector", F.abs)
    leading = F.array_position(sizes, F.array_max(sizes))
    alike = clean(vectors).withColumn("leading", leading)
    alike = alike.repartitionByRange("leading", "vec_id").sortWithinPartitions("leading", "vec_id")
    blocks = stored(_packed(alike, BLOCK_ROWS), "blocks").withColumnRenamed("pack", "block")
    packs = stored(_packed(clean(queries), PACK_ROWS), "queries")
    pages = stored(blocks.select("block", "width", "most", "least").mapInArrow(_pages, "blocks binary, most binary, least binary"), "pages")
    forward = blocks.select("block", F.col("ids").alias("block_ids"), F.col("matrix").alias("block_matrix"))
    packs = packs.select("pack", "ids", "matrix")
    query = Window.partitionBy("pack", "place")
    rank = F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))
    found, count = queries.sparkSession.createDataFrame([], FOUND), 1
    asked = packs.withColumn("open", F.lit(None).cast("array<struct<place:int,kth:bigint,bound:bigint,block:bigint>>"))
    while True:
        # The stated queries meet the summaries of all blocks, a pack and a page at a time.
        nearest = asked.crossJoin(pages).mapInArrow(_next_blocks(count), "pack bigint, place int, block bigint, bound bigint")
        turn = F.row_number().over(query.orderBy(F.desc("bound"), F.desc("block")))
        chosen = stored(nearest.withColumn("turn", turn).where(F.col("turn") <= count).drop("turn"), "chosen", MATRICES)
        if chosen.isEmpty():
            break
        scores = (chosen.groupBy("pack", "block").agg(F.collect_list("place").alias("places")).join(packs, "pack").join(forward, "block")
                  .mapInArrow(_scored(k), FOUND))
        found = stored(found.union(scores).withColumn("rank", rank).where(F.col("rank") <= k).drop("rank"), "found", MATRICES)
        # A query that got fewer blocks than it could take has none left.
        so_far = (chosen.select("pack", "place", F.struct("bound", "block").alias("last"), F.lit(None).cast("long").alias("score"))
                  .union(found.select("pack", "place", F.lit(None), "score")).groupBy("pack", "place")
                  .agg(F.min("last").alias("last"), F.count("last").alias("n"), F.when(F.count("score") == k, F.min("score")).alias("kth")))
        open_ = so_far.where(F.col("n") == count).groupBy("pack").agg(F.collect_list(
            F.struct("place", F.coalesce("kth", F.lit(_LOWEST)).alias("kth"), "last.bound", "last.block")).alias("open"))
        asked, count = packs.join(open_, "pack"), count * GROWTH
    return found.withColumn("rank", rank).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of ``embeddings``, in steps of 1/256 a component."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    steps = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k(steps.where("vec_id % 50 = 0"), steps)
