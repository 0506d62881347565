"""A Parquet table kept in versions, in which a new version writes only the markets that changed.

Under the table's folder, ``data/_written=<n>/city=<market>`` holds the rows that version ``n`` wrote, and
``markets/version=<n>`` lists for each market the version that wrote its current rows. The list is written last: a
run that fails before leaves the table as it was. Files are never replaced. One job may write at a time.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.sources import parquet as pq


def in_markets(markets: Iterable[str | None], by: str = "city") -> Column:
    """True for rows of the named markets, of which one may be null."""
    markets = list(markets)
    named = F.col(by).isin([m for m in markets if m is not None])
    return F.coalesce(named, F.lit(False)) | F.col(by).isNull() if None in markets else named


def current_versions(spark: SparkSession, path: str) -> dict[str | None, int]:
    """For each market, the version that wrote its current rows; empty for a table not yet written."""
    if not pq.exists(spark, f"{path}/markets"):
        return {}
    files = spark.read.parquet(f"{path}/markets").inputFiles()
    newest = max(int(f.rsplit("/version=", 1)[1].split("/")[0]) for f in files)
    return {r["market"]: r["written"] for r in spark.read.parquet(f"{path}/markets/version={newest}").collect()}


def read_current(spark: SparkSession, path: str, schema: StructType, versions: dict[str | None, int],
                 by: str = "city") -> DataFrame:
    """Current rows of the markets in ``versions``; folders of other markets and versions are not read."""
    if not versions:
        return spark.createDataFrame([], schema)
    written: dict[int, list] = {}
    for market, version in versions.items():
        written.setdefault(version, []).append(market)
    rows = (spark.read.schema(StructType([*schema.fields, StructField("_written", LongType())]))
            .option("basePath", f"{path}/data").parquet(*[f"{path}/data/_written={v}" for v in written]))
    current = reduce(or_, [(F.col("_written") == v) & in_markets(ms, by) for v, ms in written.items()])
    return rows.where(current).select(*schema.names)


def write_markets(rows: DataFrame, path: str, markets: Iterable[str | None], versions: dict[str | None, int],
                  by: str = "city") -> dict[str | None, int]:
    """Write ``rows``, all current rows of ``markets``, as a new version; other markets keep theirs."""
    spark, version = rows.sparkSession, time.time_ns()
    # Rebalanced, a market's rows lie in few files, and those of a large market are still written by several tasks.
    pq.write_partitioned(rows.hint("rebalance", by), f"{path}/data/_written={version}", by)
    versions = versions | dict.fromkeys(markets, version)
    listed = spark.createDataFrame(list(versions.items()), "market string, written long")
    listed.coalesce(1).write.parquet(f"{path}/markets/version={version}")
    return versions
