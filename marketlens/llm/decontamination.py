"""Benchmark decontamination that also finds questions whose names and numbers were changed.

Texts are reduced to templates: numbers, capitalised words (names, wherever they stand) and units
become typed placeholders, punctuation goes, case is folded. Windows of ``WINDOW`` template words are hashed and
joined with those of the benchmark. From each shared window the item is laid beside the document,
word by word. Windows of the texts' own words are hashed and joined too, so that copies always count,
however many numbers they hold. The words behind placeholders must correspond there: within one occurrence, each
benchmark value stands for one value, as in a question asked again with other figures. A document is
contaminated by an item when it holds at least ``LEAST_SHARE`` of the item's windows, or an unbroken passage of ``LONG_PASSAGE`` words.
An item shorter than a window is one window of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table, text_or_empty
from marketlens.session import materialize

WINDOW = 8
LEAST_SHARE = 0.5
# Words of an unbroken passage that counts whatever its share of the item.
LONG_PASSAGE = 50
# Placeholders at most in a window that leads to an item by its template; all windows do by their own words.
MOST_SLOTS = 4
# Benchmark windows sent to every executor at most (16 bytes each); larger benchmarks are shuffled.
BROADCAST_WINDOWS = 1_000_000
# Measurement and currency words that become <unit> after a number.
UNITS = ("mm|cm|m|km|metres?|meters?|miles?|feet|inch|inches|mg|g|kg|grams?|pounds?|ml|litres?|liters?|seconds?|minutes?|"
         "hours?|days?|weeks?|months?|years?|degrees?|dollars?|euros?|cents?|percent")
_NAMES = "\\p{Lu}(?<![\\p{L}\\p{N}]\\p{Lu})[\\p{L}'-]*"
_NAMES_WITHIN = "\\p{Lu}(?<=[\\p{Ll},;] .)[\\p{L}'-]*"
_PUNCTUATION = ".,;:!?\"'()[]{}*#&$%|"


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), "[\\x20\\x09-\\x0D]+")


def template(text: Column, names: str = _NAMES) -> Column:
    """The text with placeholders. White space is untouched, so its words match the text's one by one."""
    named = F.regexp_replace(text, names, "<name>")
    numbered = F.regexp_replace(named, "[0-9]+([.,:/][0-9]+)*", "<num>")
    measured = F.regexp_replace(numbered, f"(?i)(?<=<num>[ ]?)\\b({UNITS})\\b", "<unit>")
    return F.lower(F.translate(measured, _PUNCTUATION, ""))


def _plain(text: Column) -> Column:
    """The text's own words, which match those of its template one by one."""
    return F.lower(F.translate(text, _PUNCTUATION, ""))


def _both(text: Column) -> list[Column]:
    return [_words(_plain(text)).alias("words"), _words(template(text)).alias("marks")]


def _width(length: Column) -> Column:
    return F.least(length, F.lit(WINDOW))


def _windows(words: str, size: Column) -> Column:
    """(at, window) of every window of ``size`` words."""
    last = F.size(words) - size + 1
    places = F.slice(F.sequence(F.lit(0), F.greatest(last, F.lit(1)) - 1), F.lit(1), F.greatest(last, F.lit(0)))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, size)).alias("window")))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(window, item_id, offset, length): the windows that lead to an item, and its number of words."""
    width = _width(F.size("words"))
    own_word = lambda i: F.element_at("words", i) == F.element_at("inner", i)
    worded = lambda w: F.size(F.filter(F.sequence(F.lit(1), width), lambda k: own_word(w["at"] + k))) >= WINDOW - MOST_SLOTS
    # The windows are chosen before they become rows, which would each carry the whole item.
    leading = F.concat(F.filter(_windows("marks", width), worded), _windows("words", width))
    return items.select("item_id", F.size("words").alias("length"), F.inline(leading).alias("offset", "window")).distinct()


def _occurrences(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The stretches of documents that share a window with an item, laid beside the item word by word.

    ``shift`` is the place in the document where the item's first word would stand.
    """
    known = materialize(benchmark_windows(items))
    few = known.count() <= BROADCAST_WINDOWS
    small = F.broadcast if few else lambda df: df
    widths = [r["width"] for r in items.select(_width(F.size("words")).alias("width")).distinct().collect()] or [WINDOW]
    windows = F.concat(*[_windows(words, F.lit(w)) for w in sorted(widths) for words in ("marks", "words")])
    hits = materialize(docs.select("doc_id", *_both(text_or_empty())).select("doc_id", F.inline(windows))
                       .join(small(known.select("window").distinct()), "window"))
    asked = materialize(hits.join(small(known), "window").groupBy("doc_id").agg(
        F.collect_set(F.struct("item_id", "length", (F.col("at") - F.col("offset")).alias("shift"))).alias("hits")))
    said = docs.select("doc_id", *_both(text_or_empty())).join(asked, "doc_id")
    # The first words of an item are missing where the document begins within it.
    missing = lambda h: F.greatest(-h["shift"], F.lit(0))
    part = lambda words, h: F.slice(words, F.greatest(h["shift"], F.lit(0)) + 1, h["length"] - missing(h))
    cut = said.select("doc_id", F.inline(F.transform("hits", lambda h: F.struct(
        h["item_id"].alias("item_id"), h["length"].alias("length"), h["shift"].alias("shift"), missing(h).alias("missing"),
        part("words", h).alias("our_word"), part("marks", h).alias("our_mark")))))
    theirs = lambda words: F.slice(words, F.col("missing") + 1, F.size("our_word"))
    return cut.join(small(items), "item_id").select(
        "doc_id", "item_id", "length", "shift", "missing", "our_word", "our_mark", theirs("words").alias("word"), theirs("marks").alias("mark"), theirs("inner").alias("inner"))


def _stray_places(valued: DataFrame) -> DataFrame:
    """(row, strays): the places of each occurrence where a value stands for another than in most of its places."""
    told = valued.select("row", F.inline("values")).repartition("row").groupBy("row", "word", "our_word").agg(F.collect_list("i").alias("at"))
    words = told.groupBy("row", "word").agg(F.collect_list("at").alias("at"), F.sum(F.size("at")).alias("n"))
    fewer = F.flatten(F.filter("at", lambda at: 2 * F.size(at) <= F.col("n")))
    return words.groupBy("row").agg(F.flatten(F.collect_list(fewer)).alias("strays"))


def _matched_windows(occurrences: DataFrame) -> DataFrame:
    """(doc_id, item_id, length, offset, at, long): the windows of each occurrence that match.

    ``long`` tells whether the occurrence has a long passage; offset and at are null if no window matches.

    An item's value stands for the one that holds more than half of its places in the occurrence.
    Windows where another stands do not match; those without the value are not affected. Where no window
    with enough words of its own fits, only copied windows match: any list of numbers is like any other.
    """
    alike = lambda s: (s["word"] == s["our_word"]) | (s["mark"] == s["our_mark"])
    slot = lambda s: s["word"] != s["mark"]
    width = _width(F.col("length"))
    places = F.sequence(F.lit(0), F.size("spots") - width)
    window = lambda column, i: F.slice(column, i + 1, width)
    # Each step is written before the next one reads it for every window.
    laid = materialize(occurrences.select("doc_id", "item_id", "length", "shift", "missing", F.arrays_zip("word", "mark", "inner", "our_word", "our_mark").alias("spots")).withColumn(
        "fits", F.transform(places, lambda i: F.forall(window("spots", i), alike))))
    inside = lambda i: F.exists(F.slice("fits", F.greatest(i - width + 1, F.lit(0)) + 1, F.least(i + 1, width)), lambda fit: fit)
    worded = lambda i: F.size(F.filter(window("spots", i), lambda s: s["word"] == s["inner"])) >= WINDOW - MOST_SLOTS
    copied = lambda i: F.forall(window("spots", i), lambda s: s["word"] == s["our_word"])
    pairs = F.filter(F.transform("spots", lambda s, i: F.struct(
        i.alias("i"), s["word"].alias("word"), s["our_word"].alias("our_word"), (slot(s) & inside(i)).alias("kept"))), lambda v: v["kept"])
    valued = materialize(laid.withColumn("row", F.monotonically_increasing_id()).withColumn("values", pairs).withColumn(
        "asked", F.exists(places, lambda i: F.element_at("fits", i + 1) & worded(i))))
    # Words hold no blanks, so a pair's text is unique. Only where a value stands for several are places counted.
    different = lambda text: F.size(F.array_distinct(F.transform("values", text)))
    torn = different(lambda v: F.concat_ws(" ", v["word"], v["our_word"])) > different(lambda v: v["word"])
    agreed = valued.where(~torn).withColumn("strays", F.lit([]).cast("array<int>")).unionByName(
        valued.where(torn).join(_stray_places(valued.where(torn)), "row"))
    spoiled = F.flatten(F.transform("strays", lambda i: F.sequence(i - width + 1, i)))
    matched = F.array_except(F.filter(places, lambda i: F.element_at("fits", i + 1) & (F.col("asked") | copied(i))), spoiled)
    # Copied windows are part of a passage even where a value differs elsewhere.
    judged = materialize(agreed.select("doc_id", "item_id", "length", "shift", "missing", matched.alias("matched"), F.filter(places, copied).alias("copied")).withColumn(
        "passage", F.array_sort(F.array_union("matched", "copied"))))
    more = LONG_PASSAGE - WINDOW
    ends = F.slice("passage", F.lit(more + 1), F.greatest(F.size("passage") - more, F.lit(0)))
    unbroken = F.exists(F.zip_with(ends, F.slice("passage", F.lit(1), F.size(ends)), lambda last, first: last - first == more), lambda whole: whole)
    judged = judged.withColumn("long", unbroken)
    return judged.select("doc_id", "item_id", "length", "shift", "missing", "long", F.explode_outer("matched").alias("i")).select(
        "doc_id", "item_id", "length", "long", (F.col("missing") + F.col("i")).alias("offset"), (F.greatest("shift", F.lit(0)) + F.col("i")).alias("at"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): the documents that hold benchmark items, and how much of each.

    Null and empty texts hold none and are no items. Documents without a match are absent.
    """
    items = materialize(benchmark.where("text IS NOT NULL").select("item_id", "text").distinct().select("item_id", *_both(F.col("text")),
        # The first word of a sentence may be a name or a word of the question: it counts as its own word here.
        _words(template(F.col("text"), _NAMES_WITHIN)).alias("inner")).where(F.col("words")[0] != ""))
    found = _matched_windows(_occurrences(docs, items))
    # One sentence of a document that matches several of an item counts once.
    held = F.least(F.count_distinct("offset"), F.count_distinct("at"))
    return found.groupBy("doc_id", "item_id").agg(
        (held / (F.max("length") - _width(F.max("length")) + 1)).alias("share"), F.max("long").alias("long")).where(
        (F.col("share") >= LEAST_SHARE) | F.col("long")).drop("long")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, changed names and numbers included."""
    return contaminated(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
