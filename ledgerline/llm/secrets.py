"""Secrets: fixed patterns, and strings that pass for random.

Assignments to password-like names, access keys and long hexadecimal strings
have forms of their own.  Other credentials are strings drawn at random from
the alphabet of some encoding.  Every long mixed string is tested against
that: chi-squared for even use of the alphabet, runs above and below its
middle, and correlation of neighbours.  The three p-values are combined, and
the Benjamini-Hochberg rule, applied within each class of length, decides which
strings are too regular to be random.  Short strings thus cannot hide behind
the many long ones, whose tests are sharper.  What remains is reported with
the kind ``random``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.spans import bound, match_spans, of_kind, overlapped, written
from ledgerline.llm.storage import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex")

DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
# The first alphabet that holds all characters of a string is taken for its encoding.
ALPHABETS = [(r"^[0-9a-f]+$", DIGITS + "abcdef"), (r"^[0-9A-F]+$", DIGITS + "ABCDEF"), (r"^[0-9A-Z]+$", DIGITS + UPPER),
             (r"^[0-9a-z]+$", DIGITS + LOWER), (r"^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER),
             (r"^[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"), (r"", UPPER + LOWER + DIGITS + "-_+/")]

FALSE_DISCOVERIES = 0.05
# Combined p-values are counted in steps of a twentieth of their logarithm.
STEPS, LEAST_P = 20, 1e-12


def base_spans(text: Column) -> list[Column]:
    """Spans of assignments, access keys and hexadecimal strings, one array for each kind."""
    return [F.filter(match_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6),
            F.when(F.contains(text, F.lit("AKIA")), match_spans(text, ACCESS)),
            match_spans(text, HEX)]


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above z, to about 1e-4."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def randomness(value: Column) -> Column:
    """Combined p-value of the three tests: the chance that a string drawn at
    random from its encoding's alphabet looks at least as regular."""
    alphabet = reduce(lambda rest, a: F.when(value.rlike(a[0]), a[1]).otherwise(rest), reversed(ALPHABETS[:-1]), F.lit(ALPHABETS[-1][1]))

    def tests(s):
        n, a, x = s["n"], s["a"], s["x"]
        k = a - 1
        chi = a / n * F.aggregate(s["counts"], F.lit(0.0), lambda t, c: t + c * c) - n
        even = _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / k, F.lit(1 / 3)) - (1 - 2 / (9 * k))) / F.sqrt(2 / (9 * k)))
        high = F.aggregate(x, F.lit(0.0), lambda t, v: t + F.when(v > a / 2, 1.0).otherwise(0.0))
        pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda u, v: F.struct(u.alias("u"), v.alias("v")))
        runs = F.aggregate(pairs, F.lit(1.0), lambda t, p: t + F.when((p["u"] > a / 2) != (p["v"] > a / 2), 1.0).otherwise(0.0))
        mean = 2 * high * (n - high) / n + 1
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-3)))
        turns = 2 * _upper_tail(F.abs(runs - mean) / spread)
        middle = F.aggregate(x, F.lit(0.0), lambda t, v: t + v) / n
        about = F.greatest(F.aggregate(x, F.lit(0.0), lambda t, v: t + v * v) - n * middle * middle, F.lit(1e-3))
        serial = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["u"] - middle) * (p["v"] - middle)) / about
        alike = 2 * _upper_tail(F.abs(serial) * F.sqrt(n))
        half = -sum(F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-30))) for p in (even, turns, alike))
        return F.exp(-half) * (1 + half + half * half / 2)

    made = bound(F.struct(value.alias("v"), alphabet.alias("a")), lambda s: F.struct(
        F.length(s["v"]).cast("double").alias("n"), F.length(s["a"]).cast("double").alias("a"),
        F.transform(F.split(s["v"], ""), lambda c: F.instr(s["a"], c).cast("double")).alias("x"),
        F.transform(F.split(s["a"], ""), lambda c: (F.length(s["v"]) - F.length(F.replace(s["v"], c, F.lit("")))).cast("double")).alias("counts")))
    return bound(made, tests)


def too_regular(tested: DataFrame, level: float = FALSE_DISCOVERIES) -> DataFrame:
    """Per class of length, the least step of ``-log(p)`` at which strings are called regular.

    ``tested`` has ``length_class`` and ``step``.  At most a share ``level`` of
    the strings called regular are truly random.  A class may have no row.
    """
    counts = tested.groupBy("length_class", "step").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("length_class")
    ranked = counts.withColumn("rank", F.sum("n").over(by_class.orderBy(F.desc("step")))).withColumn("all", F.sum("n").over(by_class))
    return ranked.where(F.exp(-F.col("step") / STEPS) <= level * F.col("rank") / F.col("all")).groupBy("length_class").agg(F.min("step").alias("regular_from"))


def secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id``, ``base`` and ``random``, both arrays of
    struct<rank, start, end, kind> in order.  Null texts count as empty and
    give empty arrays; repeated rows give repeated results.  Random strings
    hold a letter and a digit and never overlap base spans.
    """
    text = F.coalesce("text", F.lit(""))
    mixed = F.filter(match_spans(text, MIXED), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    found = documents.select("doc_id", *[x.alias(k) for k, x in zip(KINDS, base_spans(text))], mixed.alias("mixed"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    ordered = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    base = F.array_sort(F.concat(*[F.coalesce(ordered(of_kind(F.col(k), k, i)), none) for i, k in enumerate(KINDS)]))
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", base.alias("base"), "mixed"), "secrets")
    tested = (found.where(F.size("mixed") > 0).select("row", "base", F.explode("mixed").alias("m"))
              .where(~overlapped(F.col("m.start"), F.col("m.end"), F.col("base")))
              .select("row", "m.start", "m.end", F.floor(F.log2(F.length("m.value"))).alias("length_class"),
                      F.floor(-F.log(F.greatest(randomness(F.col("m.value")), F.lit(LEAST_P))) * STEPS).alias("step")))
    tested = stored(tested, "tested")
    random = (tested.join(too_regular(tested), "length_class", "left").where(F.col("regular_from").isNull() | (F.col("step") < F.col("regular_from")))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("random").alias("kind")))).alias("random")))
    return found.join(random, "row", "left").select("doc_id", "base", F.coalesce("random", none).alias("random"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of spans of each kind, a digest of the base spans, and all spans."""
    found = secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("base", "random"))).alias("spans"))
