"""Personal data in texts: exact patterns, and a skip-chain conditional random field around them.

Patterns find the certain mentions (emails, IP addresses, card and phone numbers). What they miss are
mentions of the same data in another form, such as a card number run together with the next one. The
field labels every number and address token of a document: neighbours in reading order are linked,
and so are repeated or similar tokens, however far apart. Loopy message passing carries a label along
these links, so that a token is labelled as its likes are. Certain mentions keep their label.

The field's factors are trained piecewise on all documents, as counts of what the patterns found: how
often a token of some shape has a label, follows a label, or agrees with its last similar token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
# Belief from which a token that no pattern matched counts as personal data.
LEAST_BELIEF = 0.9
SWEEPS = 10
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Digit groups with spaces, brackets, dots or hyphens between them.
_NUMBER = re.compile(r"[0-9]+([\x20().-]{1,3}[0-9]+)*")
_DIGITS = re.compile("[0-9]+")
LIKE_DIGITS = 7
_AROUND = frozenset(".,;:!?()[]{}<>\"'")
_NOT_DIGIT = re.compile("[^0-9]+")


@dataclass(frozen=True)
class Token:
    start: int
    end: int
    kind: int  # index into KINDS, or NONE where no pattern matched
    shape: str
    likeness: str  # tokens with the same value are repeated or similar


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the address pattern, found from each @ outwards so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the certain mentions: per kind leftmost and without overlaps."""
    digits = lambda m: _NOT_DIGIT.sub("", m[0])
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or "0") <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and _luhn(d)]
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def _token(text: str, start: int, end: int, kind: int) -> Token:
    said = text[start:end]
    if "@" in said:
        return Token(start, end, kind, "@", said.partition("@")[0].lower() or said.lower())
    digits = _NOT_DIGIT.sub("", said)
    return Token(start, end, kind, f"{min(len(digits), 20)}{'.' * min(said.count('.'), 4)}", said if said.count(".") == 3 else digits[-LIKE_DIGITS:])


def _addresses(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans of the words with an @, without punctuation around them."""
    while (at := text.find("@", start, end)) >= 0:
        first = last = at
        while first > start and not text[first - 1].isspace():
            first -= 1
        while last < end and not text[last].isspace():
            last += 1
        start = last
        while text[first] in _AROUND:
            first += 1
        while text[last - 1] in _AROUND:
            last -= 1
        yield first, last


def _numbers(text: str, start: int, end: int, certain: dict[str, str]) -> Iterator[tuple[int, int]]:
    """Spans of the numbers of 4 characters or more, each with all its groups.

    Numbers side by side look like one. Where groups repeat the digits of a certain mention, they are a
    number of their own. ``certain`` has the mentions' digits by their last ``LIKE_DIGITS``.
    """
    for run in _NUMBER.finditer(text, start, end):
        groups, free = [m.span() for m in _DIGITS.finditer(text, *run.span())], 0
        parts = []
        for i in range(len(groups)):
            digits, first, like = "", None, None
            for j in range(i, free - 1, -1):
                digits = text[slice(*groups[j])] + digits
                if len(digits) >= LIKE_DIGITS:
                    like = like or certain.get(digits[-LIKE_DIGITS:])
                    if like is None or first is not None and not like.endswith(digits):
                        break
                    first = j
            if first is not None:
                parts += [(free, first), (first, i + 1)]
                free = i + 1
        for a, b in [*parts, (free, len(groups))]:
            if a < b:
                first, last = groups[a][0], groups[b - 1][1]
                if first > start and text[first - 1] == "(" and ")" in text[first:last]:
                    first -= 1
                if last - first >= 4:
                    yield first, last


def tokens(text: str, spans: list[tuple[int, int, int]]) -> list[Token]:
    """The mentions and, between them, all other words with an @ and numbers, in reading order."""
    found, done = [], 0
    certain = {d[-LIKE_DIGITS:]: d for kind, a, b in spans if KINDS[kind] in ("card", "phone") and (d := _NOT_DIGIT.sub("", text[a:b]))}
    for kind, start, end in [*sorted(spans, key=lambda s: s[1:]), (NONE, len(text), len(text))]:
        stop = max(start, done)
        for a, b in [*_addresses(text, done, stop), (stop, stop)]:
            found += [_token(text, *n, NONE) for n in _numbers(text, done, a, certain)]
            if a < b:
                found.append(_token(text, a, b, NONE))
            done = b
        if start < end:
            found.append(_token(text, start, end, kind))
        done = max(done, end)
    return found


def _links(found: list[Token]) -> Iterator[tuple[str, int, int]]:
    """Neighbours in reading order, and each token with its last similar one."""
    last: dict[str, int] = {}
    for i, token in enumerate(found):
        if i:
            yield "next", i - 1, i
        if token.likeness in last:
            yield "alike", last[token.likeness], i
        last[token.likeness] = i


def _observed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts for the factors: (factor, value, label)."""
    seen: Counter = Counter()
    for pdf in batches:
        for text in pdf["text"]:
            found = tokens(text or "", pattern_spans(text or ""))
            # A token like a certain mention may be a miss: it teaches nothing about tokens without a label.
            certain = {t.likeness for t in found if t.kind != NONE}
            clear = lambda t: t.kind != NONE or t.likeness not in certain
            seen.update(("shape", t.shape, t.kind) for t in found if clear(t))
            seen.update(("next", str(a.kind), b.kind) for a, b in pairwise(found) if clear(a) and clear(b))
    yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["factor", "value", "label", "n"])


@dataclass(frozen=True)
class Field:
    """Label weights per token shape, and label-pair weights per kind of link."""

    shapes: dict[str, np.ndarray]
    links: dict[str, np.ndarray]


def train(docs: DataFrame) -> Field:
    """Count the factors over all documents. Shapes and labels are few, so the counts are too."""
    rows = docs.select("text").mapInPandas(_observed, "factor string, value string, label int, n long").groupBy(
        "factor", "value", "label").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    follows = np.ones((NONE + 1, NONE + 1))
    for r in rows:
        if r["factor"] == "shape":
            shapes.setdefault(r["value"], np.full(NONE + 1, 0.1))[r["label"]] += r["n"]
        else:
            follows[int(r["value"]), r["label"]] += r["n"]
    total = follows.sum()
    # How much likelier a pair of neighbours is than its labels alone make it.
    lift = follows * total / np.outer(follows.sum(axis=1), follows.sum(axis=0))
    # Similar tokens that the patterns tell apart are the misses to mend, so agreement is set, not counted.
    alike = np.full((NONE + 1, NONE + 1), 0.001) + np.eye(NONE + 1)
    return Field({k: v / v.sum() for k, v in shapes.items()}, {"next": np.clip(lift, 0.5, 2.0), "alike": alike})


def beliefs(found: list[Token], field: Field) -> np.ndarray:
    """Each token's label probabilities after loopy message passing."""
    flat = np.full(NONE + 1, 1 / (NONE + 1))
    # A pattern's miss says little about a token whose likes were matched: its shape speaks for it.
    own = np.array([np.eye(NONE + 1)[t.kind] + 1e-9 if t.kind != NONE else 0.05 + field.shapes.get(t.shape, flat) for t in found])
    links = list(_links(found))
    ends = np.array([(a, b) for _, a, b in links] + [(b, a) for _, a, b in links]).reshape(-1, 2)
    if not len(ends):
        return own / own.sum(axis=1, keepdims=True)
    pair = np.array([field.links[k] for k, _, _ in links] + [field.links[k].T for k, _, _ in links])
    sent, back = np.zeros((len(ends), NONE + 1)), np.roll(np.arange(len(ends)), len(links))
    for _ in range(SWEEPS):
        total = np.log(own)
        np.add.at(total, ends[:, 1], sent)
        out = total[ends[:, 0]] - sent[back]
        out = np.einsum("ei,eij->ej", np.exp(out - out.max(axis=1, keepdims=True)), pair)
        sent = 0.5 * sent + 0.5 * np.log(out / out.sum(axis=1, keepdims=True))
    total = np.log(own)
    np.add.at(total, ends[:, 1], sent)
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def added_spans(text: str, spans: list[tuple[int, int, int]], field: Field) -> list[tuple[int, int, int]]:
    """Mentions that the patterns missed and a similar certain mention confirms."""
    found = tokens(text, spans)
    certain = {t.likeness for t in found if t.kind != NONE}
    if all(t.kind != NONE or t.likeness not in certain for t in found):
        return []
    return [(int(b.argmax()), t.start, t.end) for t, b in zip(found, beliefs(found, field))
            if t.kind == NONE and b.argmax() != NONE and b.max() >= LEAST_BELIEF]


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, certain, added): arrays of (kind, start, end) in code points, end exclusive.

    Null and empty texts have none. Added spans never overlap certain ones.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]
            certain = [pattern_spans(t or "") for t in pdf["text"]]
            more = [added_spans(t, s, field) if s else [] for t, s in zip(pdf["text"], certain)]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "certain": list(map(named, certain)), "added": list(map(named, more))})

    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id long, certain {spans}, added {spans}")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: certain mentions by kind, their digest, and all spans with those that the field adds."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_personal_data(docs, train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("certain", "added"), place))
    number_of = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[number_of(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(every).alias("spans"))
