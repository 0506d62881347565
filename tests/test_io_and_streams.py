"""Round trips, tolerant CSV reads, snapshot upserts and streaming rollups."""

from __future__ import annotations

import os
import pathlib
import tempfile
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as papq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.operators.clean import latest_snapshot
from marketlens.plans import cleaning, io, streams
from marketlens.plans.market import LISTING_OCCUPANCY_SQL
from marketlens.session import output_dir
from marketlens.sources import csv as CSV
from marketlens.sources import parquet as pq
from marketlens.sources.tables import CALENDAR_SCHEMA, RAW_SCHEMAS, read_raw
from marketlens.streaming import rollups as S
from tests.conftest import assert_same_bag, data_root, duck, rows_of_duck, rows_of_spark


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_reviews_csv_round_trip_is_lossless(spark):
    root = os.path.join(data_root(), "odd")
    assert _bag(io.reviews_csv_round_trip(spark, root)) == _bag(read_raw(spark, root, "reviews"))


def test_csv_keeps_null_empty_quotes_and_line_breaks(spark):
    # Made-up comments exercising quoting, line breaks, padding and the null/empty distinction.
    rows = [(1, 'say "hi", ok', "x"), (2, "line\nbreak\r\nand\rcr", None), (3, "", "  padded  "), (4, None, "é😀")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = tempfile.mkdtemp(prefix="csv-rt-") + "/out"
    CSV.write_csv(df, path, compression="gzip")
    back = CSV.read_csv(spark, path, df.schema)
    assert _bag(back) == _bag(df)


def test_tolerant_csv_drops_long_rows_and_pads_short_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-tol-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        # Made-up export lines: a quoted newline, a short row and a row with an extra field.
        fh.write('id,name,price\n1,"two\nlines",$10.00\n2,short\n3,"a,b",$5.00,extra\n4,"ok",$7.00\n')
    schema = StructType([f for f in RAW_SCHEMAS["listings"].fields if f.name in ("id", "name", "price")])
    got = sorted(tuple(r) for r in CSV.read_csv_tolerant(spark, folder, schema).collect())
    assert got == [(1, "two\nlines", "$10.00"), (2, "short", None), (4, "ok", "$7.00")]


def test_calendar_round_trip_and_partition_pruning(spark):
    root = os.path.join(data_root(), "odd")
    cal = read_raw(spark, root, "calendar")
    assert _bag(io.calendar_parquet_round_trip(spark, root)) == _bag(cal)
    folder = tempfile.mkdtemp(prefix="cal-") + "/calendar"
    pq.write_partitioned(cal, folder, "city")
    one = pq.read_partition(spark, folder, "city", "paris", CALENDAR_SCHEMA)
    assert _bag(one) == _bag(cal.where(F.col("city") == "paris"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(city" in plan and "paris" in plan


def test_snapshot_upsert_is_idempotent_and_order_free(spark):
    root = os.path.join(data_root(), "odd")
    raw = read_raw(spark, root, "listings")
    path = tempfile.mkdtemp(prefix="upsert-") + "/current"
    first = _bag(cleaning.upsert_latest(spark, raw, path))
    again = _bag(cleaning.upsert_latest(spark, raw, path))
    assert first == again
    keys = Counter((r[1], r[0]) for r in first)
    assert max(keys.values()) == 1
    halves = raw.randomSplit([0.5, 0.5], seed=1)
    path2 = tempfile.mkdtemp(prefix="upsert-") + "/current"
    cleaning.upsert_latest(spark, halves[1], path2)
    assert _bag(cleaning.upsert_latest(spark, halves[0], path2)) == first
    assert _bag(latest_snapshot(raw)) == first


def test_snapshot_upsert_writes_only_changed_markets(spark):
    def folders():
        return sorted(str(p.relative_to(path)) for p in pathlib.Path(path, "data").glob("*/city=*"))

    def upsert(*rows):
        df = spark.createDataFrame(rows, "city string, id long, last_scraped string, price string")
        return sorted((tuple(r) for r in cleaning.upsert_latest(spark, df, path).collect()), key=str)

    path = tempfile.mkdtemp(prefix="upsert-") + "/current"
    assert upsert() == []
    old = [("7", 1, "2024-01-01", "$5"), ("paris", 1, "2024-01-01", None), (None, 1, "2024-01-01", "$9")]
    assert upsert(*old, old[0]) == sorted(old, key=str)
    first = folders()
    assert len(first) == 3
    # The same rows again, and an older snapshot, write nothing at all.
    assert upsert(*old) == sorted(old, key=str) and upsert(("paris", 1, "2023-01-01", "$1")) == sorted(old, key=str)
    assert upsert() == sorted(old, key=str) and folders() == first
    # A newer snapshot of one market rewrites that market alone, with its other rows.
    new = [("paris", 1, "2024-02-01", "$6"), ("paris", 2, None, "$7")]
    assert upsert(*new) == sorted([old[0], old[2], *new], key=str)
    added = set(folders()) - set(first)
    assert len(added) == 1 and added.pop().endswith("city=paris")
    # The null market and one that is new.
    late = [(None, 1, "2024-03-01", "$8"), ("rome", 1, "2024-03-01", "$8")]
    assert upsert(*late) == sorted([old[0], *new, *late], key=str)


def test_streaming_occupancy_survives_batches_and_restart(spark):
    root = os.path.join(data_root(), "sf0.01")
    table = papq.read_table(os.path.join(root, "calendar.parquet"))
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    n = table.num_rows
    cuts = [0, n // 5, n // 2, n]
    # First run sees two files; a restart from the same checkpoint then sees one more.
    for i in range(2):
        papq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(src, f"part-{i}.parquet"))
    for run in range(2):
        stream = S.file_stream(spark, src, CALENDAR_SCHEMA, files_per_batch=1)
        q = S.run_update_stream(S.calendar_occupancy_state(stream), f"{out}/updates", f"{out}/checkpoint")
        q.awaitTermination()
        if run == 0:
            papq.write_table(table.slice(cuts[2], cuts[3] - cuts[2]), os.path.join(src, "part-2.parquet"))
    # A third start with nothing new must not change or double count anything.
    stream = S.file_stream(spark, src, CALENDAR_SCHEMA, files_per_batch=1)
    S.run_update_stream(S.calendar_occupancy_state(stream), f"{out}/updates", f"{out}/checkpoint").awaitTermination()
    result = S.occupancy_from_state(S.latest_rows(spark, f"{out}/updates", ["city", "listing_id"]))
    cols = result.columns
    assert_same_bag(rows_of_spark(result, cols), rows_of_duck(duck(root), LISTING_OCCUPANCY_SQL, cols))


# Made-up nights, reviews and payloads.
SMALL_FILES = [
    ("streaming_calendar_occupancy", "calendar", {"listing_id": 1, "date": "2024-05-01", "available": "t", "price": "$50"},
     ("paris", 1, 24, 0.0, 50.0, 0.0)),
    ("streaming_offer_prices", "offer_payloads",
     {"payload_id": 1, "fetched_at": datetime(2024, 5, 1, 9), "source": "search", "payload": '[{"price": 80}]'},
     ("paris", date(2024, 5, 1), 24, 24, 80.0, 80.0)),
    ("streaming_review_activity", "reviews", {"id": 1, "date": "2024-05-01", "comments": "good"}, ("paris", 2024, 24, 4.0)),
]


@pytest.mark.parametrize("job, table, row, expected", SMALL_FILES)
def test_many_small_files_make_one_batch(spark, job, table, row, expected):
    root = tempfile.mkdtemp(prefix="stream-small-")
    rows = spark.createDataFrame([row | {"city": "paris"}] * 2).coalesce(1)
    for _ in range(12):
        rows.write.mode("append").parquet(f"{root}/{table}.parquet")
    assert [tuple(r) for r in getattr(streams, job)(spark, root).collect()] == [expected]
    assert len(list(pathlib.Path(output_dir(spark, job, root, stable=True)).glob("updates/batch_id=*"))) == 1
