"""Parsing of the raw text fields: money, yes/no flags, ISO dates, weekday and month text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A decimal number without sign: "12", "12.50", ".5", "5.".
_UNSIGNED_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Flag words: which lower-cased texts mean yes and no.
TRUE_WORDS = ("t", "true")
FALSE_WORDS = ("f", "false")
# The wider yes-set used when measuring how often nights are offered.
OFFERED_WORDS = ("t", "true", "1", "yes")

# Weekday text as written by event feeds, Monday 0; anything else maps to 0.
WEEKDAY_NUMBERS = {
    "Monday": 0,
    "Tuesday": 1,
    "Wednesday": 2,
    "Thursday": 3,
    "Friday": 4,
    "Saturday": 5,
    "Sunday": 6,
    "0": 0,
    "1": 1,
    "2": 2,
    "3": 3,
    "4": 4,
    "5": 5,
    "6": 6,
}


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName, mode: str = "strict") -> Column:
    """Money text such as ``$1,234.00`` to a double.

    ``strict`` deletes every ``$`` and ``,`` and accepts only an optionally signed decimal
    number; anything else is null. ``lenient`` keeps only digits and dots (so signs and
    currency words are lost) and is null when no number remains.
    """
    c = _c(c)
    if mode == "strict":
        # Character-level test of the signed-decimal shape (cheaper than a regular expression):
        # besides digits only an optional leading sign and at most one dot, and at least one digit.
        s = F.translate(c, "$,", "")
        rest = F.translate(s, "0123456789", "")
        sign_ok = (F.when(rest.startswith("-"), s.startswith("-"))
                   .when(rest.startswith("+"), s.startswith("+")).otherwise(F.lit(True)))
        ok = rest.isin("", ".", "-", "+", "-.", "+.") & (F.length(s) > F.length(rest)) & sign_ok
        return F.when(ok, s.try_cast("double"))
    if mode == "lenient":
        s = F.regexp_replace(c, r"[^0-9.]", "")
        return F.when(s.rlike(_UNSIGNED_DECIMAL), s.try_cast("double"))
    raise ValueError(f"unknown money mode {mode!r}")


def flag(c: ColumnOrName, default: int | None = None,
         true_words=TRUE_WORDS, false_words=FALSE_WORDS) -> Column:
    """Lower-cased yes/no text to 1/0; other values (and null) give ``default``."""
    low = F.lower(_c(c))
    other = F.lit(default).cast("int")
    return (
        F.when(low.isin(*true_words), F.lit(1))
        .when(low.isin(*false_words), F.lit(0))
        .otherwise(other)
        .cast("int")
    )


def availability_flag(c: ColumnOrName) -> Column:
    """1 when a night is free ('t'/'true' in any case), else 0 - unknown flags count as booked."""
    return F.coalesce(F.lower(_c(c)).isin(*TRUE_WORDS), F.lit(False)).cast("int")


def iso_date(c: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd`` text naming a real day as a date; anything else is null."""
    # The pattern parse is strict: it must consume the whole text, with 4-digit year and
    # 2-digit month and day naming a real calendar day.
    return F.try_to_date(_c(c), "yyyy-MM-dd")


def weekday_number(c: ColumnOrName) -> Column:
    """Weekday text as written ('Monday'..'Sunday', '0'..'6') to 0-6; anything else is 0."""
    mapping = F.create_map(*[x for k, v in WEEKDAY_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, _c(c)), F.lit(0)).cast("int")


def month_number(c: ColumnOrName, default: int = 1) -> Column:
    """Month text read as a whole number (kept even outside 1-12); non-numeric or null gives ``default``."""
    c = _c(c)
    return F.coalesce(F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int")), F.lit(default)).cast("int")
