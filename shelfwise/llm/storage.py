"""Results in between, written once so that later steps and retries start from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import work_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder named by ``spark.checkpoint.dir`` and read it from there.

    What was exchanged to make the table is no longer needed then, and Spark
    frees its room on disk at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "steps")
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
