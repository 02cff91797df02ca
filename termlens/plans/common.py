"""Helpers shared by the jobs: table access and input spreading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots, if the session sets ``termlens.spreadInput`` to true.

    A small Parquet file in one row group is read by one task, which would then tokenize
    the whole corpus alone. Larger inputs have enough splits, and reshuffling their text
    would cost more than it gains, so this is off unless asked for.
    """
    if df.sparkSession.conf.get("termlens.spreadInput", "false") != "true":
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
