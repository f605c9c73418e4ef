"""From raw documents to a sharded training corpus, stage by stage.

Each stage takes the documents that the one before kept and writes what it
keeps, so a lost executor never costs more than one stage.  Rows pass with all their
columns; the last stage adds ``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import without_benchmark
from ledgerline.llm.mixing import mixed_rows
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.sharding import with_shard
from ledgerline.llm.storage import stored
from ledgerline.llm.toxicity import REJECT, learnable, toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the table ``labels``, doesn't find toxic."""
    model = train(docs, learnable(spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.where(toxicity(spark, model) < REJECT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the table ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target shares; documents of short sources may come twice."""
    return mixed_rows(docs).select("given.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with the output shard of each."""
    return with_shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
