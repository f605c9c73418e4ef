"""Benchmark decontamination that also catches re-parameterised questions.

Texts are turned into templates: numbers, names and units become typed
placeholders that remember their value.  Documents and benchmark items are
joined on the hashes of five-token windows, both of the plain words in lower case
and of the templates.  Windows that keep the order of the item are read together.
There a window counts as held if its words are the same, or if it is the same
template and each value of the item is always replaced by the same value.  A
document that holds at least 80% of an item's windows this way is contaminated,
whatever numbers and names it uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hashing import chunks, code_points, lowered, mixed, run_hashes, shingle_hashes, word_runs
from ledgerline.llm.storage import stored

WIDTH = 5
SHARE = 0.8
# Templates with fewer plain words say too little to match on alone.
PLAIN_WORDS = 3
# Up to this many different benchmark windows (32 MB) are broadcast to drop the
# others' windows early; a larger benchmark is matched by the join alone.
BROADCAST_WINDOWS = 4_000_000

NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
# Units of measure, money and time; they count as such only after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml l s sec min h hr ms meters metres kilometers kilometres miles feet inches "
         "grams kilograms pounds ounces liters litres seconds minutes hours days weeks months years percent dollars euros cents").split()
SENTENCE_END = [ord(c) for c in ".!?:\n\"“”"]


def _templates(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens, their placeholders (0 for plain words), and where each text's tokens start."""
    codes, starts = code_points(texts)
    first, last = word_runs(codes)
    low = lowered(codes)
    tokens, text = run_hashes(low, first, last), np.searchsorted(starts, first, "right")
    digits = np.concatenate([[0], np.cumsum((codes >= 48) & (codes <= 57))])
    number = digits[last] - digits[first] == last - first
    ends = np.flatnonzero(np.isin(codes, SENTENCE_END))
    before = np.concatenate([[0], last[:-1]])
    opens = np.searchsorted(ends, first) > np.searchsorted(ends, before)
    same_text = np.concatenate([[False], text[1:] == text[:-1]])
    after_number = np.concatenate([[False], number[:-1]]) & same_text
    # Capitalised inside a sentence; words all in capitals may be shouted, not named.
    name = (codes[first] != low[first]) & (last - first > 1) & (codes[first + 1] == low[first + 1]) & ~opens & same_text
    unit = after_number & np.isin(tokens, _unit_hashes())
    kinds = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
    # 1,250.5 is one number, and all its digits are its value.
    kept = ~(number & after_number & (first - before == 1))
    heads = np.flatnonzero(kept)
    if len(heads):
        part = np.arange(len(tokens)) - heads[np.cumsum(kept) - 1]
        tokens = np.add.reduceat(tokens * (2 * part + 1).astype(np.uint64), heads)
    return tokens, kinds[kept], np.concatenate([[0], np.cumsum(kept)])[np.searchsorted(first, starts)]


def _unit_hashes() -> np.ndarray:
    codes, _ = code_points(UNITS)
    return run_hashes(codes, *word_runs(codes))


def _windows(words: np.ndarray, kinds: np.ndarray, starts: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows in each form: their hashes, texts, places in the text, first tokens and whether a token is a placeholder.

    The forms are the plain words, the template, and the template with names as
    plain words, which is the same in every letter case.
    """
    for slots in (np.zeros(len(kinds), bool), kinds != 0, (kinds == NUMBER) | (kinds == UNIT)):
        found, at = shingle_hashes(np.where(slots, kinds, words), starts, width)
        text, row = np.repeat(np.arange(len(at) - 1), np.diff(at)), np.arange(len(found))
        place = row - at[text]
        first = starts[text] + place
        last = np.minimum(first + width, starts[text + 1])
        sums = np.concatenate([[0], np.cumsum(slots)])
        filled = sums[last] - sums[first]
        telling = last - first - filled >= PLAIN_WORDS
        if not slots.any():
            yield found, text, place, first, slots
            continue
        use = telling & (filled > 0)
        yield found[use], text[use], place[use], first[use], slots
        # Other templates are matched together with the nearest telling one to either side.
        left = np.maximum.accumulate(np.where(telling, row, -1))
        right = np.minimum.accumulate(np.where(telling, row, len(row))[::-1])[::-1]
        for near, inside in ((left, left >= at[text]), (right, right < at[text + 1])):
            use = np.flatnonzero(~telling & inside)
            yield mixed(found[use] ^ mixed(found[near[use]] + (near[use] - use).astype(np.uint64))), text[use], place[use], first[use], slots


def template_windows(text: Column, known: np.ndarray | None = None, widths: tuple[int, ...] = (WIDTH,)) -> Column:
    """The windows of a text, plain and as templates, as array<struct<window, place, width, slots>>.

    ``known``, sorted, limits them to given hashes.  ``slots`` holds a value for
    each token, 0 for plain words.  Texts of fewer than five words have one
    window; ``widths`` lists the lengths of window to take from longer texts.
    """
    shared = None if known is None else SparkSession.active().sparkContext.broadcast(known)

    @F.arrow_udf("array<struct<window:bigint,place:int,width:int,slots:array<bigint>>>")
    def windows(texts: pa.Array) -> pa.Array:
        parts, counts = [[np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros((0, WIDTH), np.int64)]], [np.zeros(0, np.int64)]
        for _, group in chunks(texts.to_pylist()):
            words, kinds, starts = _templates(group)
            padded, rows = np.concatenate([words, np.zeros(WIDTH, np.uint64)]), []
            for width in widths:
                for found, owner, place, first, slots in _windows(words, kinds, starts, width):
                    found = found.view(np.int64)
                    if shared is not None:
                        nearest = np.minimum(np.searchsorted(shared.value, found), max(len(shared.value) - 1, 0))
                        use = np.flatnonzero(shared.value[nearest] == found) if len(shared.value) else np.zeros(0, np.int64)
                        found, owner, place, first = found[use], owner[use], place[use], first[use]
                    size = np.minimum(width, starts[owner + 1] - first)
                    filled = np.concatenate([slots, np.zeros(WIDTH, bool)])[first[:, None] + np.arange(WIDTH)] & (np.arange(WIDTH) < size[:, None])
                    values = np.where(filled, padded[first[:, None] + np.arange(WIDTH)], np.uint64(0)).view(np.int64)
                    rows.append((owner, found, place.astype(np.int32), size.astype(np.int32), values))
            owner, *columns = (np.concatenate(c) for c in zip(*rows, strict=True))
            order = np.argsort(owner, kind="stable")
            for part, column in zip(parts, columns, strict=True):
                part.append(column[order])
            counts.append(np.bincount(owner, minlength=len(group)))
        found, places, sizes, flat = (np.concatenate(p) for p in parts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * WIDTH), pa.array(flat.ravel()))
        rows = pa.StructArray.from_arrays([pa.array(found), pa.array(places), pa.array(sizes), lists], ["window", "place", "width", "slots"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)), rows)

    return windows(text)


def contamination(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold benchmark items, as ``doc_id, row, item_id, share``.

    ``row`` is a hash of ``doc_id`` and ``text``, by which even rows with null or
    repeated ids can be told apart.  Null and empty texts hold nothing and are
    held by nothing.
    """
    items = stored(benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), F.explode(template_windows(F.col("text"))).alias("w")).select("item_id", "item", "w.*").distinct(), "items")
    hashes = items.select("window").distinct()
    known = np.sort(hashes.toArrow()["window"].to_numpy()) if hashes.count() <= BROADCAST_WINDOWS else None
    # Items of fewer than five words are one window, which a longer document has only among windows of that length.
    widths = tuple(sorted({WIDTH, *(r.width for r in items.select("width").distinct().collect())}))
    found = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.explode(template_windows(F.col("text"), known, widths)).alias("d")).select(
        "doc_id", "row", F.col("d.window").alias("window"), F.col("d.place").alias("at"), F.col("d.slots").alias("values"))
    pairs = F.filter(F.arrays_zip("slots", "values"), lambda p: p["slots"] != 0)
    aligned = (found.join(items, "window").groupBy("doc_id", "row", "item_id", "item", (F.col("at") - F.col("place")).alias("shift"))
               .agg(F.collect_set("place").alias("places"), F.collect_set(F.when(F.forall(pairs, lambda p: p["slots"] == p["values"]), F.col("place"))).alias("same"),
                    F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.slots")))
    held = (aligned.select("doc_id", "row", "item_id", "item", F.explode(F.when(consistent, F.col("places")).otherwise(F.col("same"))).alias("place")).distinct()
            .groupBy("doc_id", "row", "item_id", "item").agg(F.count("*").alias("held")))
    sizes = items.groupBy("item").agg(F.countDistinct("place").alias("size"))
    return held.join(sizes, "item").withColumn("share", F.col("held") / F.col("size")).where(F.col("share") >= share).select("doc_id", "row", "item_id", "share")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    held = contamination(documents, benchmark).select("row").distinct()
    rows = documents.select(F.struct("*").alias("given"), F.xxhash64("doc_id", "text").alias("row"))
    return rows.join(held.hint("merge"), "row", "left_anti").select("given.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of it that the document holds."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("row")
