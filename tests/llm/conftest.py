"""A small made-up corpus with odd rows, as documents with an extra column whose name clashes."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("den", "fis", "gor", "hul", "jat", "kem", "lum")]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Plain texts, copies in other case, near copies, a shared passage and line, and null or blank texts."""
    texts: list[str | None] = [None, "", " \t\n ", "word", "WORD", "two  words", "x" * 5000, "a\x1cb c é", "so " * 400]
    texts += [" ".join(prose(i, 60)) for i in range(12)]
    texts += [" ".join(prose(i, 60)).upper() for i in range(3)]
    base = prose(99, 200)
    texts += [" ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]) for i in range(20)]
    passage = " ".join(prose(77, 30))
    texts += [f"{' '.join(prose(100 + i, 40))}\n Shared Line \n{passage} {' '.join(prose(200 + i, 20))}" for i in range(12)]
    return [(i * 7 % 1009, t, "en", None if i % 9 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
