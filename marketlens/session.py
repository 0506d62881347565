"""Session helpers: a tuned local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "spark.marketlens.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marketlens",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on and the UI off, for command-line runs and tests."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is read as is; without it the job
    stops. Only a local session gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str, source: str, stable: bool = False) -> str:
    """Folder for the tables a job writes: ``<base>/<job>/<hash of the input folder>/run-<id>``.

    The base is ``spark.marketlens.outputDir`` when set, else a ``marketlens`` folder beside
    the checkpoints. Every run gets a fresh folder, so nothing written earlier is ever
    replaced or removed. With ``stable`` the per-input folder itself is returned, for state
    that later runs must find again (streaming checkpoints, versioned tables).
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/marketlens"
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    root = f"{base.rstrip('/')}/{job}/{tag}"
    return root if stable else f"{root}/run-{time.time_ns():x}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, by: str | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    With ``by``, the table is partitioned by that column, so that a filter on one value reads only its files.
    With ``rows_per_file``, no file holds more rows: one task reads a small Parquet file whole, however costly
    its rows are to work on, and more files share that work out.

    Cuts the lineage like ``checkpoint()`` but computes the input a single time (a reliable
    checkpoint of an unpersisted plan evaluates it twice), and survives lost executors
    because the data sits in the shared folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/marketlens-stage/{uuid.uuid4().hex}"
    if by is None:
        df.write.mode("error").option("maxRecordsPerFile", rows_per_file).parquet(path)
        return spark.read.parquet(path)
    # Rebalanced, a value's rows lie in few files, and a large value's rows are still spread over several tasks.
    df.hint("rebalance", by).write.mode("error").option("maxRecordsPerFile", rows_per_file).partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
