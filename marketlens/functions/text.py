"""Text helpers: packed lists, letter tokens and character counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amenity_count(c: ColumnOrName) -> Column:
    """Number of comma-separated pieces of a packed list (``{}`` is one piece); null gives 0."""
    return F.coalesce(F.size(F.split(_c(c), ",", -1)), F.lit(0)).cast("int")


def letter_tokens(c: ColumnOrName) -> Column:
    """Maximal runs of Unicode letters, lower-cased; everything else separates tokens."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(r"\p{L}+"), 0)


def code_point_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points, as stored (no trimming)."""
    return F.char_length(_c(c))
