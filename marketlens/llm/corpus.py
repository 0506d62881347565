"""Shared pieces of the corpus jobs: table access, word and case rules, and in-task batching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The characters that separate words: space, \t, \n, \v, \f and \r.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns (all by default) of a corpus table."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def fold_case(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for null and for white space alone."""
    single = F.btrim(F.regexp_replace(text_or_empty(text), "[\\x20\\x09-\\x0D]+", " "), F.lit(" "))
    spaces = F.octet_length(single) - F.octet_length(F.replace(single, F.lit(" ")))
    return F.when(single == "", 0).otherwise(spaces + 1).cast("long")
