"""A table merged in place by micro-batches, for streams of keyed records.

Rows are spread over ``buckets`` hash buckets of their key.  A micro-batch
rewrites only the buckets its records touch: it reads each touched bucket's
current version, merges the batch into it, and writes the result as a new
version folder named after the batch.  Appending (bucket, version) rows to
a small manifest is the commit; readers take each bucket's newest committed
version.

A batch always merges into the versions committed *before* it, so a batch
replayed after a restart produces the same result, and a batch whose
manifest rows already exist is skipped.  Merges therefore need not be
idempotent (product histories keep exact repeats).

Layout under ``root``: ``data/version=<batch>/bucket=<b>/`` and ``_manifest/``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()),
                                 T.StructField("version", T.LongType()),
                                 T.StructField("stream", T.StringType()),
                                 T.StructField("batch", T.LongType())])


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, buckets: int = 64):
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), key, schema, buckets
        # An empty append creates the manifest folder, so first reads find a (typed, empty) table.
        spark.createDataFrame([], _MANIFEST_SCHEMA).write.mode("append").parquet(f"{self.root}/_manifest")

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest")

    def _versions(self) -> dict[int, int]:
        """Newest committed version per bucket; at most ``buckets`` rows reach the driver."""
        return {r["bucket"]: r["version"] for r in self.manifest().groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _read_versions(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/data/version={v}/bucket={b}" for b, v in sorted(versions.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The current table."""
        return self._read_versions(self._versions())

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame],
              stream: str = "") -> None:
        """Merge ``batch`` into the buckets it touches with ``combine(current, batch)``.

        A batch is known by its ``stream`` (say, the checkpoint folder) and its
        number there; one that was committed before a restart is skipped, and a
        new stream into the same table starts afresh.  ``combine`` must keep at
        least one row for every key of ``batch``, so every touched bucket gets a
        non-empty new version.
        """
        if self.manifest().where((F.col("stream") == stream) & (F.col("batch") == batch_id)).limit(1).count():
            return
        # The touched bucket ids: at most ``buckets`` values.
        touched = sorted(r[0] for r in batch.select(bucket_of(self.key, self.buckets)).distinct().collect())
        if not touched:
            return
        versions = self._versions()
        version = max(versions.values(), default=-1) + 1
        current = self._read_versions({b: v for b, v in versions.items() if b in touched})
        merged = combine(current, batch.select(*self.schema.fieldNames()))
        (merged.select(*self.schema.fieldNames(), bucket_of(self.key, self.buckets).alias("bucket"))
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/data/version={version}"))
        self.spark.createDataFrame([(b, version, stream, batch_id) for b in touched], _MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest")
