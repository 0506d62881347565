"""Streaming jobs: each reads a raw table as a file stream, maintains checkpointed state and
returns the current result table once the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.market import LISTING_OCCUPANCY_SQL, REVIEW_ACTIVITY_BY_YEAR_SQL
from marketlens.session import output_dir
from marketlens.sources.tables import RAW_SCHEMAS, table_path
from marketlens.streaming import rollups as S

# Every batch loads and saves the whole state, whatever it reads, so batches go by size and not by number of files.
BATCH_BYTES = 2 ** 30


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Stream source folder and file filter for table ``name`` (a folder, or one Parquet file).

    Spark lists the files, so any storage that it reads will do."""
    path = table_path(root, name)
    folder, _, file = path.rpartition("/")
    files = spark.read.schema(RAW_SCHEMAS[name]).parquet(path).inputFiles()
    return (folder, file) if [f.rpartition("/")[2] for f in files] == [file] else (path, None)


def _run(spark, root, job, name, state_fn, keys):
    out = output_dir(spark, job, root, stable=True)
    folder, glob = _source(spark, root, name)
    stream = S.file_stream(spark, folder, RAW_SCHEMAS[name], file_glob=glob, bytes_per_batch=BATCH_BYTES)
    q = S.run_update_stream(state_fn(stream), f"{out}/updates", f"{out}/checkpoint")
    q.awaitTermination()
    return S.latest_rows(spark, f"{out}/updates", keys)


def streaming_calendar_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per-listing occupancy, mean price and estimated revenue, maintained as calendar rows arrive."""
    state = _run(spark, root, "streaming_calendar_occupancy", "calendar", S.calendar_occupancy_state,
                 ["city", "listing_id"])
    return S.occupancy_from_state(state)


def streaming_review_activity(spark: SparkSession, root: str) -> DataFrame:
    """Review counts and mean comment length per market and year, maintained as reviews arrive."""
    state = _run(spark, root, "streaming_review_activity", "reviews", S.review_activity_state, ["city", "year"])
    return S.review_activity_from_state(state)


def streaming_offer_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per market and capture day: payload count and extracted price summary, maintained as payloads arrive."""
    state = _run(spark, root, "streaming_offer_prices", "offer_payloads", S.offer_prices_state, ["city", "w"])
    return S.offer_prices_from_state(state)


# The streamed results equal the batch rollups over the same rows.
STREAMING_CALENDAR_OCCUPANCY_SQL = LISTING_OCCUPANCY_SQL
STREAMING_REVIEW_ACTIVITY_SQL = REVIEW_ACTIVITY_BY_YEAR_SQL
