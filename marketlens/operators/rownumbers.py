"""Consecutive row numbers 1..n in a stated order, without funnelling the table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir, materialize


def consecutive_ids(df: DataFrame, order: Sequence[str], name: str = "row_id") -> DataFrame:
    """Add ``name`` = 1..n following ascending ``order`` (nulls first, strings in code-point order).

    The table is range-partitioned and sorted by Spark; each row gets its partition index and
    a position inside the partition. The sorted, tagged table is checkpointed so positions stay
    fixed if a task is re-run, then per-partition counts (one row per partition, a bounded
    table) give each partition its offset. Identical rows receive consecutive numbers.
    The numbers are positional labels; they are not meant to join other tables.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .transform(materialize))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = tagged.join(F.broadcast(offsets), "_pid")
    row_id = (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("long")
    return out.withColumn(name, row_id).drop("_pid", "_mid", "_cnt", "_first", "_before")
