"""Parquet sinks and scans partitioned by market."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, by: str = "city", mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet under ``path`` with one folder per value of ``by``.

    Every task writes its own files for the markets it holds, so a market with a large share of
    the rows is written in parallel rather than by one task.
    """
    df.write.mode(mode).partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table written by ``write_partitioned``; a declared schema keeps column types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partition(spark: SparkSession, path: str, by: str, value: str, schema=None) -> DataFrame:
    """Rows of one partition. The filter on the partition column prunes every other folder."""
    from pyspark.sql import functions as F
    return read_partitioned(spark, path, schema).where(F.col(by) == value)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
