"""Near-duplicate documents by weighted min-hash signatures.

A text is a weighted set: its five-word shingles, weighted by how often they
occur.  Darts are thrown at every unit of weight; a dart has a time and a
coordinate, both fixed by the hash of the unit, so equal units of two texts are
hit by the same darts.  The earliest dart of each coordinate is the signature,
and two texts agree in a coordinate with the probability of their weighted
similarity.  Throwing stops when all coordinates are hit, which takes a number
of darts that does not depend on the text's length.

Groups of coordinates (bands) are the join keys.  Texts that share a band with
the same least document form a family, and families are compared exactly, in
blocks of bounded size; only links that connect a family are returned.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.hashing import chunks, mixed, shingle_hashes, word_hashes
from ledgerline.llm.storage import stored

WIDTH = 5
SIMILAR = 0.8
# At a similarity of 0.8, two texts share none of 24 bands of 5 with probability 7e-5.
BANDS, ROWS = 24, 5
# Families are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 400_000
# Larger blocks are sifted by longer signatures before texts are compared; the
# margin is four standard errors.
SIFT, MARGIN = 400, 0.08

_DART, _PLACE = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text, sorted, their counts, and where each text's start."""
    found, starts = shingle_hashes(*word_hashes(texts), WIDTH)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return found[at], np.diff(np.append(at, len(found))).astype(float), np.searchsorted(text[at], np.arange(len(texts) + 1))


def signatures(elements: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The times of the earliest darts, one row of ``size`` coordinates for each weighted set.

    Weights may be any positive numbers.  Empty sets get infinite times.
    """
    sets = len(starts) - 1
    units = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.repeat(np.arange(sets), np.diff(starts)), units)
    number = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    covered = np.minimum(np.repeat(weights, units) - number, 1)
    cells = mixed(np.repeat(elements, units) + number.astype(np.uint64) * _PLACE)
    total = np.bincount(owner, covered, sets)
    out = np.full(sets * size, np.inf)
    horizon = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    todo = total > 0
    while todo.any():
        active = np.flatnonzero(todo[owner])
        time, thrown, several = np.zeros(len(active)), 0, 1
        while len(active):
            darts = mixed(cells[active, None] + np.arange(thrown + 1, thrown + several + 1, dtype=np.uint64) * _DART)
            times = time[:, None] + np.cumsum(-np.log(((darts >> np.uint64(11)).astype(float) + 0.5) / 2**53), 1)
            hit = times <= horizon[owner[active], None]
            partly = covered[active] < 1
            if partly.any():
                hit[partly] &= (mixed(darts[partly]) >> np.uint64(11)).astype(float) / 2**53 < covered[active[partly], None]
            row, column = np.nonzero(hit)
            coordinate = (((darts[row, column] & np.uint64(2047)) * np.uint64(size)) >> np.uint64(11)).astype(np.int64)
            np.minimum.at(out, owner[active[row]] * size + coordinate, times[row, column])
            going = times[:, -1] <= horizon[owner[active]]
            active, time, thrown = active[going], times[going, -1], thrown + several
            several = min(2 * thrown, 256)
        todo &= np.isinf(out.reshape(sets, size)).any(1)
        horizon[todo] *= 2
    return out.reshape(sets, size)


def _signed(texts: pa.Array) -> pa.Array:
    """A hash of each text's words, its bands, and its number of shingles."""
    contents, bands, sizes = [], [], []
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for _, group in chunks(texts.to_pylist()):
        words, at = word_hashes(group)
        contents += [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(at[:-1], at[1:], strict=True)]
        elements, weights, starts = weighted_shingles(group)
        found = signatures(elements, weights, starts, BANDS * ROWS).view(np.uint64) * factors
        bands.append(mixed(found.reshape(-1, BANDS, ROWS).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64).ravel())
        sizes.append(np.add.reduceat(np.append(weights, 0), starts[:-1]) * (np.diff(starts) > 0))
    keys = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate([np.zeros(0, np.int64), *bands])), BANDS).cast(pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(contents, pa.binary()), keys, pa.array(np.concatenate([np.zeros(0), *sizes]).astype(np.int64))], ["content", "bands", "shingles"])


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets, each its sorted elements and their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return shared / (a[1].sum() + b[1].sum() - shared)


def _connected(members: pa.Table) -> pa.Table:
    """Links that connect all similar members of a block, each to the least of its group."""
    ids, texts = members["id"].to_numpy(), members["text"].to_pylist()
    order = np.argsort(ids, kind="stable")
    ids, texts = ids[order], [texts[i] or "" for i in order]
    elements, weights, starts = weighted_shingles(texts)
    sets = [(elements[a:b], weights[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    sizes = np.array([w.sum() for _, w in sets])
    group = np.arange(len(ids))
    signed = signatures(elements, weights, starts, SIFT) if len(ids) > 8 else None
    for i in range(len(ids) - 1):
        # Sets whose sizes differ too much can't be similar.
        others = np.flatnonzero((group[i + 1:] != group[i]) & (np.minimum(sizes[i + 1:], sizes[i]) >= SIMILAR * np.maximum(sizes[i + 1:], sizes[i]))) + i + 1
        if signed is not None and len(others):
            alike = (signed[others] == signed[i]).mean(1)
            others = others[np.argsort(-alike, kind="stable")][: (alike >= SIMILAR - MARGIN).sum()]
        for j in others:
            if group[i] != group[j] and similarity(sets[i], sets[j]) >= SIMILAR:
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    linked = group != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[group[linked]]})


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of each document: ``id, class_id``, one row for each row of ``documents``.

    Documents are in one class if a chain of links with a similarity of 0.8 or
    more connects them; ``class_id`` is the least ``id`` of the class.  ``id``
    is ``doc_id``, or a hash of the text where that is null; rows that share it
    are one document.  Texts without words are alone in their class.
    """
    return _classes(documents.select(_id().alias("id"), "text")).select("id", "class_id")


def _id() -> Column:
    return F.coalesce("doc_id", F.xxhash64("text"))


def _classes(keyed: DataFrame) -> DataFrame:
    """The class of each row of ``id, text`` and any other columns, with all of them but the text."""
    signed_text = F.arrow_udf(_signed, "struct<content:binary,bands:array<bigint>,shingles:bigint>")
    own_columns = [c for c in keyed.columns if c != "text"]
    signed = stored(keyed.select(*own_columns, signed_text("text").alias("s")).select(*own_columns, "s.*"), "signatures")
    # One text stands for all its exact copies.
    texts = stored(signed.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("shingles").alias("shingles")), "texts")
    keys = texts.select("id", "shingles", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("family"), F.max("id").alias("last")).where("family < last").select("band", "family")
    families = stored(keys.join(shared, "band").select("family", "id", "shingles").distinct(), "families")
    blocks = families.groupBy("family").agg(F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Every pair of a family's blocks meets in one task.
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (families.join(blocks, "family").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    # Texts always travel to their tasks: the task list grows with the corpus and is no broadcast.
    links = keyed.select("id", "text").join(tasks.hint("merge"), "id").groupBy("family", "i", "j").applyInArrow(_connected, "a bigint, b bigint")
    classes = components(links)
    own = texts.select("content", F.col("id").alias("first")).join(classes.withColumnRenamed("node", "first"), "first", "left").select("content", F.coalesce("component", "first").alias("class_id"))
    return signed.join(own, "content", "left").select(*own_columns, F.coalesce("class_id", "id").alias("class_id"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one of the least id, with its columns unchanged.

    Different texts under one id are different documents.  Of rows with the same
    id and text, or the same text and no id, one stays.
    """
    row = F.xxhash64("doc_id", "text")
    classes = _classes(documents.select(row.alias("id"), _id().alias("name"), "text"))
    kept = classes.groupBy("class_id").agg(F.min(F.struct("name", "id")).alias("least")).select(F.col("least.id").alias("row"))
    # The join leaves equal rows side by side, so numbering them moves nothing.
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    rows = documents.select(F.struct("*").alias("given"), row.alias("row")).join(kept.hint("merge"), "row", "left_semi")
    return rows.withColumn("copy", copy).where("copy = 1").select("given.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
