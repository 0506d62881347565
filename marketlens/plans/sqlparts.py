"""SQL fragments shared by the reference SQL statements beside the jobs (portable ANSI-style SQL)."""


def money_sql(col: str) -> str:
    """Strict money parse: delete '$' and ',', accept an optionally signed decimal number."""
    s = f"replace(replace({col}, '$', ''), ',', '')"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN CAST({s} AS DOUBLE) END)")


def iso_date_sql(col: str) -> str:
    """ISO date text naming a real day, else null."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END)"


def free_sql(col: str = "available") -> str:
    """1 when the night is free ('t'/'true' in any case), else 0."""
    return f"(CASE WHEN lower({col}) IN ('t', 'true') THEN 1 ELSE 0 END)"


def flag_sql(col: str) -> str:
    """'t'/'true' -> 1, 'f'/'false' -> 0, else null."""
    return (f"(CASE WHEN lower({col}) IN ('t', 'true') THEN 1 "
            f"WHEN lower({col}) IN ('f', 'false') THEN 0 END)")


def band_sql(expr: str) -> str:
    return f"({expr} BETWEEN 10 AND 2000)"
