"""Ingest and round-trip jobs: declared-schema loads, processed copies, CSV and partitioned Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import output_dir
from marketlens.sources import csv as CSV
from marketlens.sources import parquet as pq
from marketlens.sources.tables import RAW_SCHEMAS, read_raw, table_path

MARKET_TABLES = ("listings", "calendar", "reviews")


def ingest_market_files(spark: SparkSession, root: str) -> DataFrame:
    """Load each market's raw tables with declared schemas, keep processed Parquet copies partitioned
    by market, and report a manifest row per market and table: rows, columns and
    'loaded' / 'empty' / 'missing'. A missing table is reported, not raised."""
    out = output_dir(spark, "ingest_market_files", root)
    markets = read_raw(spark, root, "markets").select("city")
    parts = []
    for name in MARKET_TABLES:
        schema = RAW_SCHEMAS[name]
        try:
            df = spark.read.schema(schema).parquet(table_path(root, name))
            df.limit(1).count()
        except AnalysisException:
            parts.append(markets.select("city", F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("n_rows"),
                                        F.lit(0).alias("n_columns"), F.lit("missing").alias("status")))
            continue
        pq.write_partitioned(df, f"{out}/processed/{name}", "city")
        counts = spark.read.schema(schema).parquet(f"{out}/processed/{name}").groupBy("city").agg(
            F.count(F.lit(1)).alias("n_rows"))
        rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
        parts.append(markets.join(counts, "city", "left").select(
            "city", F.lit(name).alias("table_name"), rows.alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"),
            F.when(rows > 0, "loaded").otherwise("empty").alias("status")))
    manifest = parts[0].unionByName(parts[1]).unionByName(parts[2])
    manifest.write.mode("errorifexists").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


INGEST_MARKET_FILES_SQL = " UNION ALL ".join(
    f"""SELECT m.city, '{t}' AS table_name, count(x.city) AS n_rows, {len(RAW_SCHEMAS[t].fields)} AS n_columns,
        CASE WHEN count(x.city) > 0 THEN 'loaded' ELSE 'empty' END AS status
        FROM markets m LEFT JOIN {t} x ON m.city = x.city GROUP BY m.city""" for t in MARKET_TABLES)


def reviews_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export reviews as gzip-compressed header CSV and read them back with the declared schema."""
    reviews = read_raw(spark, root, "reviews")
    path = output_dir(spark, "reviews_csv_round_trip", root) + "/reviews_csv"
    CSV.write_csv(reviews, path, compression="gzip")
    return CSV.read_csv(spark, path, RAW_SCHEMAS["reviews"])


def calendar_parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the calendar as Parquet partitioned by market and read it back with its declared schema.

    One market is also read alone, from its own folder, and must hold as many rows as it was written with."""
    cal = read_raw(spark, root, "calendar")
    path = output_dir(spark, "calendar_parquet_round_trip", root) + "/calendar"
    pq.write_partitioned(cal, path, "city")
    if first := cal.select("city").first():
        alone = pq.read_partition(spark, path, "city", first["city"], RAW_SCHEMAS["calendar"])
        written, found = cal.where(F.col("city") == first["city"]).count(), alone.count()
        if written != found:
            raise ValueError(f"market {first['city']}: {written} rows written, {found} read back")
    return pq.read_partitioned(spark, path, RAW_SCHEMAS["calendar"]).select(*cal.columns)
