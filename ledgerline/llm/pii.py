"""Personal data: fixed patterns, and contexts learned from what they find.

Emails, IP addresses, payment cards and phone numbers have forms of their own.
Other identifiers (customer numbers, policy numbers) do not, but they stand in
the same contexts.  The entities found by form are the seeds: the two words
before a seed are a lexical pattern, and every identifier-like token after the
same words is an instance of it.  A single word that opens the text or a line, or
follows another identifier, is a pattern too, as in lists of labelled values.
Spark scores the graph of patterns and instances a few times over: a pattern is
as good as its instances, an instance as good as its patterns.  Instances of
trusted patterns are reported with the kind ``context``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import match_spans, of_kind, overlapped, written
from ledgerline.llm.storage import stored

# A look-behind keeps a long run of letters or digits from being tried again at
# each of its characters; the matches are those of the plain patterns.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Identifier-like: tokens with a digit or @, a run of them counting as one.
TOKEN = r"(?<!\S)(?=\S*[0-9@])\S++(?: (?=\S*[0-9@])\S++)*+"
# The last word, if nothing but a line's start or the identifier before stands in front of it.
LABEL = r"(?:^|\n)[^\S\n]*+(\S++)\s*+$"
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

ROUNDS = 3
MIN_SEEDS = 3
TRUST = 0.8


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def worth(c, i):
        d = c.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, d: a + d) % 10 == 0


def base_spans(text: Column) -> list[Column]:
    """Spans of emails, IP addresses, cards and phone numbers, one array for each kind."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    valid_card = lambda s: F.when(F.length(digits(s)).between(16, 19), luhn(digits(s))).otherwise(False)
    return [
        F.when(F.contains(text, F.lit("@")), match_spans(text, EMAIL)),
        F.filter(match_spans(text, IP), lambda s: s["value"].rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")),
        F.filter(match_spans(text, CARD), valid_card),
        F.when(F.contains(text, F.lit("+")), F.filter(match_spans(text, PHONE), lambda s: F.length(digits(s)).between(8, 15))),
    ]


KINDS = ("email", "ip", "card", "phone")


def _instances(text: Column) -> Column:
    """Identifier-like tokens with the words before them, as array<struct<start, end, value, patterns>>."""
    def instance(s):
        value = F.rtrim(s["value"], F.lit(".,;:!?)\"'"))
        words = F.filter(F.split(F.lower(s["before"]), r"\s+"), lambda w: w != "")
        two = F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))
        label = F.regexp_extract(F.lower(s["before"]), LABEL, 1)
        return F.struct(s["start"].alias("start"), (s["start"] + F.length(value)).alias("end"), value.alias("value"),
                        F.array_compact(F.array(two, F.when(label != "", F.concat(F.lit("\n "), label)))).alias("patterns"))

    return F.filter(F.transform(match_spans(text, TOKEN), instance), lambda s: (F.size(s["patterns"]) > 0) & (F.length(s["value"]) >= 4))


def trusted_patterns(edges: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, trust: float = TRUST) -> DataFrame:
    """Patterns whose instances are personal data.

    ``edges`` has ``pattern``, ``value`` and ``seed`` (found by form).  Each
    round sets a pattern's score to the mean of its instances' scores, with one
    worthless instance added, and an instance's score to the chance that not
    all its patterns are wrong; seeds stay at 1.  Patterns with fewer than
    ``min_seeds`` different seeds are never trusted.  Returns ``pattern, score``.
    """
    edges = edges.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    supported = edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).where(F.col("seeds") >= min_seeds)
    edges = stored(edges.join(supported.select("pattern"), "pattern"), "edges")
    scored = edges.withColumn("value_score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("value_score") / (F.count("*") + 1)).alias("score"))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(1 - doubt).alias("value_score"))
        scored = edges.join(values, "value")
    return patterns.where(F.col("score") >= trust)


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``doc_id``, ``base`` and ``learned``, both arrays of
    struct<rank, start, end, kind> in order.  Null texts count as empty and
    give empty arrays; repeated rows give repeated results.  Learned spans
    never overlap base ones.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", *[x.alias(k) for k, x in zip(KINDS, base_spans(text))], _instances(text).alias("instances"))
    none = F.array().cast("array<struct<rank:int,start:bigint,end:bigint,kind:string>>")
    base = F.concat(*[F.coalesce(of_kind(F.col(k), k, i), none) for i, k in enumerate(KINDS)])
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", base.alias("base"), "instances"), "personal")
    instances = (found.where(F.size("instances") > 0).select("row", "base", F.explode("instances").alias("i")).select("row", "i.*", overlapped(F.col("i.start"), F.col("i.end"), F.col("base")).alias("seed"))
                 .withColumn("pattern", F.explode("patterns")).drop("patterns"))
    learned = (instances.where(~F.col("seed")).join(trusted_patterns(instances).select("pattern"), "pattern")
               .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.lit(len(KINDS)).alias("rank"), "start", "end", F.lit("context").alias("kind")))).alias("learned")))
    return found.join(learned, "row", "left").select("doc_id", "base", F.coalesce("learned", none).alias("learned"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of spans of each kind, a digest of the base spans, and all spans."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.concat("base", "learned")).alias("spans"))
