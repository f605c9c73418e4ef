"""Toxicity: a linear classifier over character n-grams.

A text's features are its character n-grams inside words, hashed and counted
once each.  Each feature is scaled by its naive Bayes log-count ratio, how much
likelier it is in toxic texts than in others, and logistic regression learns
the weights of the scaled features.  Spelling variants and word stems so count
without any word list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hashing import chunks, code_points, lowered, word_runs

BITS = 20
LENGTHS = (4, 5, 6, 7, 8)
# The classifier is fitted on at most this many labelled texts, drawn by hash.
TRAINING_TEXTS = 12_000
REJECT = 0.7


def ngrams(texts: list[str], kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature), sorted and each once, for the n-grams of all texts.

    N-grams may include the character before and after a word.  ``kept`` limits
    features to those where it is true.
    """
    codes, starts = code_points(texts)
    codes = lowered(codes)
    first, last = word_runs(codes)
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Every word with one character on either side, which counts as a space.
    letters = np.full(len(codes) + max(LENGTHS), 32, np.uint32)
    lengths = last - first
    place = np.repeat(first, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters[place] = codes[place]
    first = np.maximum(first - 1, 0)
    lengths = last + 1 - first
    place = np.repeat(first, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = np.repeat(last + 1, lengths) - place
    value, found = np.zeros(len(place), np.uint32), []
    for i in range(max(LENGTHS)):
        value = (value + letters[place + i]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        if i + 1 in LENGTHS:
            ok = left > i
            feature = (value[ok] * np.uint32(0x85EBCA77)) >> np.uint32(32 - BITS)
            at = place[ok]
            if kept is not None:
                use = kept[feature]
                feature, at = feature[use], at[use]
            found.append((np.searchsorted(starts, at, "right") - 1 << BITS) | feature)
    both = np.unique(np.concatenate(found))
    return both >> BITS, both & ((1 << BITS) - 1)


def fit(texts: list[str], toxic: np.ndarray, steps: int = 300, penalty: float = 1e-2, rare: float = 1 / 300) -> tuple[np.ndarray, float]:
    """Weights by feature, scaling included, and the intercept.

    Features seen in fewer than a share ``rare`` of the texts (or 3), or about as common in both classes,
    get weight 0.  Both classes count alike in total, as toxic texts are few.
    """
    size, y = 1 << BITS, toxic.astype(float)
    if not 0 < y.sum() < len(y):
        return np.zeros(size, np.float32), 1.0 if y.sum() else -1.0
    bad, everywhere = np.zeros(size), np.zeros(size)
    for start, group in chunks(texts):
        rows, features = ngrams(group)
        bad += np.bincount(features, y[start + rows], size)
        everywhere += np.bincount(features, minlength=size)
    ratio = np.log((bad + 1) / (y.sum() + 2)) - np.log((everywhere - bad + 1) / (len(y) - y.sum() + 2))
    ratio[(everywhere < max(3, rare * len(y))) | (np.abs(ratio) < 1)] = 0
    # Only telling features are kept, so memory stays small.
    kept = [(start + rows, features.astype(np.int32)) for start, group in chunks(texts) for rows, features in [ngrams(group, ratio != 0)]]
    rows, features = (np.concatenate(part) for part in zip(*kept, strict=True))
    names, features = np.unique(features, return_inverse=True)
    scale = ratio[names]
    weights, bias = np.zeros(len(names)), float(np.log(y.mean() / (1 - y.mean())))
    speed, speed_bias = np.full(len(names), 1e-8), 1e-8
    importance = np.where(toxic, (1 - y.mean()) / y.mean(), 1)
    for _ in range(steps):
        logit = np.bincount(rows, (weights * scale)[features], len(y)) + bias
        wrong = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * importance
        slope = np.bincount(features, wrong[rows], len(names)) * scale / len(y) + penalty * weights
        speed, speed_bias = speed + slope**2, speed_bias + wrong.mean() ** 2
        weights -= 0.05 * slope / np.sqrt(speed)
        bias -= 0.05 * wrong.mean() / np.sqrt(speed_bias)
    out = np.zeros(size, np.float32)
    out[names] = weights * scale
    return out, bias


def predict(texts: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """The chance that each text is toxic."""
    logit, used = np.full(len(texts), bias), weights != 0
    for start, group in chunks(texts):
        rows, features = ngrams(group, used)
        logit[start: start + len(group)] += np.bincount(rows, weights[features], len(group))
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """Fit on the texts of ``labels`` (``doc_id, toxic``; rows with nulls are left out).

    At most ``texts`` of them are used, chosen by a hash of ``doc_id``.  That
    bounds the broadcast of the chosen ids and the one task that learns from the
    texts; the driver gets the weights alone.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, toxic = [], []
        for batch in batches:
            read += batch["text"].to_pylist()
            toxic += batch["toxic"].to_pylist()
        weights, bias = fit(read, np.array(toxic, float) > 0)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [float(bias)]})

    model = rows.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    return fit([], np.zeros(0)) if model is None else (np.frombuffer(model["weights"], np.float32), model["bias"])


def toxicity(spark: SparkSession, model: tuple[np.ndarray, float]) -> Column:
    """The toxicity of the column ``text``, from 0 to 1, from the whole text alone; null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(predict(text.to_pylist(), *shared.value), pa.float64())

    return score("text")


def with_toxicity(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Adds the column ``toxicity``; one of that name in the input is replaced."""
    return documents.withColumn("toxicity", toxicity(documents.sparkSession, model))


def learnable(labels: DataFrame) -> DataFrame:
    """Labels to learn from; a third of all documents, by checksum of the id, is held out."""
    return labels.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents, learnable(spark.read.parquet(f"{folder}/labels.parquet")))
    scored = with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= REJECT).cast("int").alias("predicted"))
