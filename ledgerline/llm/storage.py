"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerline.session import work_root

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, arrow_rows: int | None = None) -> DataFrame:
    """Write a table that several later steps read, and return it reread.

    The files lie under the session's checkpoint folder, so a lost executor
    costs a reread and not a recomputation of everything before.  What was
    shuffled to make the table is deleted as soon as it is written.  With
    ``arrow_rows``, Python gets so many rows at a time, which bounds memory where
    rows are long.
    """
    spark = df.sparkSession
    path = f"{work_root(spark, 'llm')}/{name}-{uuid.uuid4().hex}"
    settings = {FREE_SHUFFLES: "true"} | ({ARROW_ROWS: str(arrow_rows)} if arrow_rows else {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
