"""Phrases whose words keep company more often than chance, counted by fingerprints.

Prefix polynomials (Rabin-Karp) give every run of words a 64-bit fingerprint in a
few array operations.  Spark adds up the fingerprints, each with a second, smaller
polynomial and a pointer to one place where it occurs.  Only frequent ones are
read back from the text as phrases.  Where the second polynomials of a
fingerprint differ, two phrases share it, and those are counted by their text.

Single words are counted first, then pairs, and so on: a phrase can only be
frequent if its parts are, and a bit map of fixed size tells most others apart
before they are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.hashing import chunks, code_points, mixed
from ledgerline.llm.storage import stored

SEPARATORS, BLANKS = ".,;:!?\n\x0b\f\r", " \t"
BASE, PRIME, PRIME_BASE = 0x9E3779B97F4A7C15, 2**31 - 1, 1_234_567_891
# A chunk needs about 100 bytes of memory for each character.
CHUNK = 1 << 18
# Texts that a Python worker gets at a time.
TEXT_ROWS = 500
# The bit map has 2 ** MAP_BITS bits, whatever the corpus.
MAP_BITS = 26
COUNTED = "fingerprint bigint, n bigint, low int, high int, row bigint, start int, length int"
SPELLED = "fingerprint bigint, lang string, phrase string, n bigint"


def _powers(base: int, n: int, modulus: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, doubling what is there."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        more = out * np.uint64(pow(base, len(out), modulus))
        out = np.concatenate([out, more if modulus == 2**64 else more % np.uint64(modulus)])
    return out[:n]


class Polynomials:
    """Both polynomials over runs of a sequence, from their prefix sums."""

    def __init__(self, values: np.ndarray, small: np.ndarray):
        n = len(values) + 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(BASE, n, 2**64)[:-1])])
        self.shifts = _powers(pow(BASE, -1, 2**64), n, 2**64)
        self.small_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(small * _powers(PRIME_BASE, n, PRIME)[:-1] % np.uint64(PRIME))])
        self.small_shifts = _powers(pow(PRIME_BASE, -1, PRIME), n, PRIME)

    def of(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prime = np.uint64(PRIME)
        return mixed((self.sums[last] - self.sums[first]) * self.shifts[first]), (self.small_sums[last] - self.small_sums[first]) % prime * self.small_shifts[first] % prime


class Words:
    """The words of some texts, and the fingerprints of runs of them."""

    def __init__(self, texts: list[str], langs: list[str], bits: int):
        codes, self.starts = code_points(texts)
        self.codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
        separator = np.isin(codes, [ord(c) for c in SEPARATORS])
        edges = np.diff(~(separator | np.isin(codes, [ord(c) for c in BLANKS])), prepend=False, append=False).nonzero()[0]
        self.first, self.last, self.bits = edges[::2], edges[1::2], np.uint64(64 - bits)
        self.piece, self.text = np.cumsum(separator)[self.first], np.searchsorted(self.starts, self.first, "right") - 1
        values = self.codes.astype(np.uint64) + np.uint64(1)
        self.runs = Polynomials(*Polynomials(values, values).of(self.first, self.last))
        self.salt = mixed(np.array([zlib.crc32(x.encode()) for x in langs], np.uint64) + np.uint64(1))[self.text]

    def phrases(self, width: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, fingerprint and second polynomial of all runs of ``width`` words within a piece whose parts may be frequent."""
        at = np.arange(max(0, len(self.first) - width + 1))
        at = at[self.piece[at] == self.piece[at + width - 1]]
        if frequent is not None:
            part = np.zeros(len(self.first), bool)
            shorter, hashes, _ = self.phrases(width - 1, None)
            part[shorter] = held(frequent, hashes)
            at = at[part[at] & part[at + 1]]
        hashes, small = self.runs.of(at, at + width)
        return at, mixed(hashes ^ self.salt[at]) >> self.bits, small


def held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = mixed(hashes) >> np.uint64(64 - MAP_BITS)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1


def _bitmap(fingerprints: DataFrame) -> np.ndarray:
    """A map with a bit for each fingerprint; its size is fixed, and so is what reaches the driver."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            found = [np.unique(np.concatenate([*found, mixed(np.asarray(batch["fingerprint"]).view(np.uint64)) >> np.uint64(64 - MAP_BITS)]))]
        places = found[0]
        words, at = np.unique(places >> np.uint64(6), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), at) if len(at) else places
        yield pa.RecordBatch.from_pydict({"word": words.astype(np.int64), "bits": bits.view(np.int64)})

    words = fingerprints.select("fingerprint").mapInArrow(fold, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << MAP_BITS - 6, np.int64)
    out[np.asarray(words["word"])] = np.asarray(words["bits"])
    return out.view(np.uint8)


def _counted(texts: DataFrame, width: int, frequent: np.ndarray | None, bits: int) -> DataFrame:
    """How often each fingerprint of ``width`` words occurs, with one of its places."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, langs = np.asarray(batch["row"]), batch["lang"].to_pylist()
            for start, group in chunks((t.as_py() for t in batch["text"]), CHUNK):
                words = Words(group, langs[start: start + len(group)], bits)
                at, hashes, small = words.phrases(width, shared.value)
                if not len(at):
                    continue
                order = np.argsort(hashes, kind="stable")
                edges = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
                kept, small = at[order[edges]], small[order].astype(np.int32)
                text = words.text[kept]
                yield pa.RecordBatch.from_pydict({
                    "fingerprint": hashes[order[edges]].view(np.int64), "n": np.diff(edges, append=len(order)),
                    "low": np.minimum.reduceat(small, edges), "high": np.maximum.reduceat(small, edges), "row": rows[start + text],
                    "start": (words.first[kept] - words.starts[text]).astype(np.int32), "length": (words.last[kept + width - 1] - words.first[kept]).astype(np.int32)})

    return texts.mapInArrow(count, COUNTED).groupBy("fingerprint").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), *[F.first(c).alias(c) for c in ("row", "start", "length")])


def _spelled(texts: DataFrame, width: int, frequent: np.ndarray | None, shared_by_two: np.ndarray, bits: int) -> DataFrame:
    """Phrases whose fingerprints are in the map ``shared_by_two``, counted by their text."""
    maps = texts.sparkSession.sparkContext.broadcast((frequent, shared_by_two))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for start, group in chunks((t.as_py() for t in batch["text"]), CHUNK):
                words = Words(group, langs[start: start + len(group)], bits)
                at, hashes, _ = words.phrases(width, maps.value[0])
                known = held(maps.value[1], hashes)
                at, hashes = at[known], hashes[known]
                word = lambda i: words.codes[words.first[i]: words.last[i]].tobytes().decode("utf-32-le", "surrogatepass")
                yield pa.RecordBatch.from_pydict({
                    "fingerprint": hashes.view(np.int64), "lang": pa.array([langs[start + words.text[i]] for i in at], pa.string()),
                    "phrase": pa.array([" ".join(word(j) for j in range(i, i + width)) for i in at], pa.string()), "n": np.ones(len(at), np.int64)})

    return texts.mapInArrow(spell, SPELLED).groupBy("fingerprint", "lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, longest: int = 3, least: int = 10, bits: int = 64) -> DataFrame:
    """All phrases of up to ``longest`` words found at least ``least`` times: ``lang, phrase, width, n``.

    ``texts`` has ``row`` (unique), ``lang`` and ``text``, without nulls.  Fewer ``bits`` make
    fingerprints collide more often, which changes the work but not the result.
    """
    out, frequent = [], None
    for width in range(1, longest + 1):
        counts = stored(_counted(texts, width, frequent, bits).where(F.col("n") >= least), "fingerprints", TEXT_ROWS)
        alone, several = counts.where("low = high"), counts.where("low != high")
        places = alone.groupBy("row").agg(F.collect_list(F.struct("start", "length", "n")).alias("places"))
        phrase = F.translate(F.regexp_replace(F.expr("substring(text, place.start + 1, place.length)"), "[ \t]+", " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        read = texts.join(places, "row").select("lang", "text", F.explode("places").alias("place")).select("lang", phrase.alias("phrase"), F.col("place.n").alias("n"))
        if not several.isEmpty():
            spelled = _spelled(texts, width, frequent, _bitmap(several), bits).join(several.select("fingerprint"), "fingerprint", "left_semi")
            read = read.union(spelled.where(F.col("n") >= least).select("lang", "phrase", "n"))
        out.append(stored(read.withColumn("width", F.lit(width)), "phrases"))
        frequent = _bitmap(counts) if width < longest else None
    return reduce(DataFrame.union, out)


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, most_common: int = 2000, bits: int = 64) -> DataFrame:
    """The phrases of two to ``longest`` words whose parts occur together most strongly, for each ``lang``.

    Words end at blanks, and phrases at ``. , ; : ! ?`` and line ends; A to Z count as
    lower case.  A phrase found ``a`` times is cut in two where its parts, found
    ``l`` and ``r`` times, explain it best; ``score`` is a million times a * a / (l * r).
    Phrases found less than ``least`` times are left out, and so are parts of a longer
    one that makes up half of their occurrences or more.  Null texts are empty, a
    null language is ``und``, and repeated rows count each time.  Returns
    ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of words of the language.
    """
    text = F.coalesce("text", F.lit(""))
    texts = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"),
                                    F.regexp_count(text, F.lit(f"[^{BLANKS}{SEPARATORS}]+")).alias("words")), "texts")
    found = frequent_phrases(texts.drop("words"), longest, least, bits)
    words = F.split("phrase", " ")
    joined = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    candidates = found.where("width > 1").withColumnRenamed("n", "a")
    parts = found.select("lang", F.col("phrase").alias("part"), "n")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("width") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumns({"_over": F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), "_under": exact("l") * exact("r")})
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("cut"))
    # Every shorter phrase inside a candidate, with the count of the most frequent candidate around it.
    inner = candidates.where("width > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("width") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("width") - F.col("size") + 1)))
    around = inner.groupBy("lang", joined(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    own = weakest.join(around, ["lang", "phrase"], "left").where("around IS NULL OR 100 * around < 50 * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_common)
    total = texts.groupBy("lang").agg(F.sum("words").alias("n"))
    return top.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
