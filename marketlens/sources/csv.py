"""CSV exports and reads: header CSV (plain or gzip), and a tolerant reader for ragged exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 quoting (quotes inside values are doubled), no whitespace trimming, and a NUL
# character as the null marker so that null and the empty string stay distinct.
NULL_MARKER = "\u0000"
_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> None:
    """Header CSV, values kept byte for byte; null is written as the NUL marker, ``""`` is the empty string."""
    w = df.write.mode(mode).options(**_OPTIONS).option("emptyValue", '""')
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV (plain or gzip) with a declared schema.

    Quoted fields may hold commas, quotes, line breaks and carriage returns; ``""`` reads back as
    the empty string and the NUL marker as null. Gzip files are not splittable, so large exports
    should be written as many files.
    """
    return (spark.read.schema(schema).options(**_OPTIONS).option("emptyValue", "")
            .option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))


def read_csv_tolerant(spark: SparkSession, path: str, schema: T.StructType,
                      corrupt_col: str = "_corrupt_record") -> DataFrame:
    """Read header CSV, dropping rows with more fields than the schema and null-padding short rows.

    Spark's permissive mode fills missing trailing fields with nulls and records the raw line of
    any malformed row in ``corrupt_col``. A malformed row is kept only when its field count
    (commas outside quotes, plus one) does not exceed the schema width.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType(), True)])
    df = (spark.read.schema(full).options(**_OPTIONS).option("emptyValue", "")
          .option("multiLine", "true").option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", corrupt_col).csv(path))
    unquoted = F.regexp_replace(corrupt_col, '"[^"]*+"', "")
    n_fields = F.length(unquoted) - F.length(F.translate(unquoted, ",", "")) + 1
    keep = F.col(corrupt_col).isNull() | (n_fields <= len(schema.fields))
    # Spark refuses scans that read only the corrupt-record column (as a bare count would);
    # tying the filter to the first data column keeps that column in every scan.
    anchor = F.length(F.coalesce(F.col(schema.fields[0].name).cast("string"), F.lit(""))) >= 0
    return df.where(keep & anchor).drop(corrupt_col)
