"""Removal of lines that many documents repeat, with the lines kept as levelled sorted runs.

Every batch of documents adds one run: its distinct line hashes in order, each with the number of documents that hold
the line. When ``FANOUT`` runs share a level they are merged into one run of the next level, so a corpus of n batches is
held in about ``FANOUT * log(n)`` runs. Lines that have reached the limit by then move to runs of their own, with which
every later batch is merge-anti-joined: it adds only lines that are still open. A run is written once and never
changed; the list of current runs is a plain value that the caller keeps.

A line's key is the line without white space at either end and with A-Z folded to a-z. Blank lines
have no key and always stay. Keys are compared by their 128-bit MD5.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import WHITE_SPACE, fold_case, read_table, text_or_empty
from marketlens.session import materialize

FANOUT = 3
MIN_DOCUMENTS = 10
BATCHES = 4


@dataclass(frozen=True)
class Run:
    """Sorted (line, documents) rows of some batches; ``level`` counts the merges. ``common`` runs hold lines at the limit."""

    level: int
    lines: DataFrame
    common: bool = False


def _lines() -> Column:
    return F.split(text_or_empty(), "\n", -1)


def _key(line: Column) -> Column:
    """MD5 of the line's key in hex; null for a blank line. Spark hashes text in array functions, but not bytes."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(key != "", F.md5(fold_case(key)))


def _merged(runs: list[Run]) -> DataFrame:
    together = reduce(DataFrame.unionByName, [r.lines for r in runs])
    return materialize(together.groupBy("line").agg(F.sum("documents").alias("documents")).sortWithinPartitions("line"))


def _compacted(runs: list[Run], common: bool, min_documents: int) -> list[Run]:
    level = 0
    while len(full := [r for r in runs if r.level == level and r.common == common]) >= FANOUT:
        merged, level = _merged(full), level + 1
        runs = [r for r in runs if r not in full]
        if common:
            runs.append(Run(level, merged, True))
        else:
            at_limit = F.col("documents") >= min_documents
            runs += [Run(level, merged.where(~at_limit)), Run(0, merged.where(at_limit), True)]
    return runs


def add_batch(runs: list[Run], docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> list[Run]:
    """The runs after a new batch of documents (unique ids), compacted where a level is full.

    ``min_documents`` must be the same for all batches and for :func:`drop_repeated_lines`.
    """
    keys = docs.select(F.explode(F.array_distinct(F.transform(_lines(), _key))).alias("line")).where("line IS NOT NULL").select(F.unhex("line").alias("line"))
    counted = keys.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
    for run in runs:
        if run.common:
            counted = counted.join(run.lines.hint("merge"), "line", "left_anti")
    runs = [*runs, Run(0, materialize(counted.sortWithinPartitions("line")))]
    return _compacted(_compacted(runs, False, min_documents), True, min_documents)


def repeated_lines(runs: list[Run], min_documents: int) -> DataFrame:
    """Hashes of the lines that at least ``min_documents`` documents of all batches hold."""
    # A line of a common run may have open counts elsewhere; together they are above the limit still.
    counted = reduce(DataFrame.unionByName, [r.lines for r in runs])
    return counted.groupBy("line").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= min_documents).select("line")


def drop_repeated_lines(docs: DataFrame, runs: list[Run], min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped`` (replaced if there); other columns stay as they are.

    Lines are merge-joined with the runs by hash and the places of repeated ones return to their
    document; texts are never taken apart in the shuffle. A null or empty text is one blank line.
    """
    docs = docs.drop("kept_text", "n_lines", "n_dropped")
    repeated = repeated_lines(runs, min_documents)
    placed = docs.select("doc_id", F.posexplode(F.transform(_lines(), _key)).alias("place", "line")).where("line IS NOT NULL").withColumn("line", F.unhex("line"))
    dropped = placed.join(repeated.hint("merge"), "line", "left_semi").groupBy("doc_id").agg(
        F.collect_set("place").alias("_places"))
    joined = docs.join(dropped.hint("shuffle_hash"), "doc_id", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(_lines()) - 1), F.col("_places"))
    # The lambda's argument holds the lines, so that a text is split once however many lines it has.
    kept = F.get(F.transform(F.array(F.struct(_lines().alias("lines"), places.alias("places"))), lambda text: F.transform(
        text["places"], lambda i: F.get(text["lines"], i))), F.lit(0))
    return joined.select(
        *docs.columns,
        F.when(F.col("_places").isNull(), text_or_empty()).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.size(_lines()).cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"))


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of what stays, after all batches were counted."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    runs: list[Run] = []
    for batch in range(BATCHES):
        runs = add_batch(runs, docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch))
    return drop_repeated_lines(docs, runs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


COMMON_LINES_REMOVED_SQL = """
WITH placed AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM placed
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""
