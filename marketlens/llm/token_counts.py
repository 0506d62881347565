"""Exact token counts for every prefix of a text, from one pass of the tokenizer.

The counts obey ``tokens(first i words) = tokens(first i - 1 words) + tokens(word i)``, because the
tokenizer never joins characters across white space. Storing that running sum answers how long a
text is, whether it fits a limit and where to cut it, without encoding anything again. Repeated
words are encoded once per worker and then looked up.

This holds for tokenizers that drop white space (such as ``word_bpe_49k.json``); one that encodes
spaces is refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table, text_or_empty

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Word lengths a worker remembers before it starts afresh, and the longest word it remembers.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 40
_GAPS = re.compile("[ \t\n\x0b\x0c\r]+")


@cache
def _tokenizer(content: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if count("a  b\n") != count("a") + count("b"):
        raise ValueError("this tokenizer encodes white space, so its counts do not add up word by word")
    return tokenizer


@cache
def _known(content: str) -> dict[str, int]:
    return {}


def _word_tokens(words: list[str], content: str) -> np.ndarray:
    """Tokens of each word; words not met before are encoded together."""
    known = _known(content)
    if len(known) > CACHED_WORDS:
        known.clear()
    new = [w for w in set(words) if w not in known]
    sizes = dict(zip(new, map(len, _tokenizer(content).encode_batch_fast(new, add_special_tokens=False))))
    counts = np.fromiter((known[w] if w in known else sizes[w] for w in words), np.int32, len(words))
    known.update((w, n) for w, n in sizes.items() if len(w) <= CACHED_LENGTH)
    return counts


def prefix_tokens(text: str | Column, tokenizer_path: str) -> Column:
    """Array whose entry i is the exact token count of the text's first i words, from 0 to all of them.

    Null, empty and blank texts give ``[0]``. No begin, end or other special tokens are added; their
    strings inside a text count as the tokenizer reads them.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = f.read()

    @F.pandas_udf("array<int>")
    def running(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for texts in batches:
            yield pd.Series([np.concatenate([[0], np.cumsum(_word_tokens([w for w in _GAPS.split(t or "") if w], content))])
                             .astype(np.int32) for t in texts], index=texts.index, dtype=object)

    return running(text)


def words_within(prefixes: str | Column, budget: int) -> Column:
    """How many leading words fit into ``budget`` tokens."""
    return F.size(F.filter(prefixes, lambda n: n <= budget)) - 1


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds the context limit, and how many words fit into it.

    The tokenizer file is looked up in ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = read_table(spark, tables_dir, "documents", "doc_id", "text").select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), prefix_tokens("text", path).alias("prefixes"))
    n_tokens = F.element_at("prefixes", -1).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"),
                          words_within("prefixes", TOKEN_LIMIT).cast("long").alias("words_within_limit"))
