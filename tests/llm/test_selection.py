"""Token counts, quality, mixing, decontamination, personal data, licences and the pipeline."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import decontamination, licenses, mixing, personal_data, quality, token_counts
from marketlens.llm.corpus import word_count
from tests.llm.conftest import prose


def test_word_count(spark):
    texts = {None: 0, "": 0, " \t\n": 0, "one": 1, " two\r\n\x0bwords ": 2, "é\u00a0ü 日本": 2, "a " * 50_000: 50_000}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["n"] for r in table.select("text", word_count().alias("n")).collect()} == texts


def test_prefix_token_counts(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    whole = tokenizers.Tokenizer.from_file(path)
    got = docs.select("text", token_counts.prefix_tokens("text", path).alias("p")).withColumn(
        "fit", token_counts.words_within("p", 20)).collect()
    for r in got:
        assert r["p"][-1] == len(whole.encode(r["text"] or "", add_special_tokens=False))
        assert r["fit"] == sum(n <= 20 for n in r["p"]) - 1


def test_mix_meets_targets(docs, no_docs):
    sized = docs.select("doc_id", "source", F.lit(10).cast("long").alias("size"), F.lit(None).cast("double").alias("quality"))
    first, again = (sorted(mixing.mix(sized).collect(), key=lambda r: r["doc_id"]) for _ in range(2))
    assert first == again and len(first) == docs.count()
    assert all(0 <= r["copies"] <= mixing.MAX_EPOCHS for r in first)
    taken: dict = {}
    for r in first:
        taken.setdefault((r["source"], r["target"]), []).append(10 * r["copies"])
    assert all(abs(sum(v) - target) <= 5 for (_, target), v in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(10 * len(first))
    assert mixing.mix(sized.limit(0)).count() == 0


def test_targets_stop_at_the_cap(spark):
    sized = spark.createDataFrame([("a", 1000), ("b", 10), (None, 100)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    # b and the null source stop at 3 times their size; a takes the rest.
    assert got == pytest.approx({"b": 30, None: 300, "a": 780})


def test_quality_on_held_out_texts(spark, docs, no_docs):
    """Made-up junk: words with markers behind them, or one word over and over."""
    texts = [(i, " ".join(prose(i, 40)), 1) for i in range(150)]
    texts += [(i, " ".join(w + "###" for w in prose(i, 40)) if i % 2 else " ".join(prose(i, 1) * 40), 0) for i in range(150, 300)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality.fit_on_labels(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    held = table.where(quality.held_out()).select("quality", quality.score(spark, model).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == r["quality"] for r in held) / len(held) > 0.95
    scores = docs.select(quality.score(spark, model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)
    blank = quality.fit(no_docs.select("doc_id", "text", F.lit(1).alias("label")))
    assert {r["s"] for r in docs.select(quality.score(spark, blank).alias("s")).collect()} == {0.5}


QUESTION = "A train leaves for Boston at noon and covers 120 miles before Anna, who paid 35 dollars, gets off after 120 miles of rails"


def test_contamination_by_a_very_long_item(spark):
    """An item of 10,000 words, every fifth a number, met word for word and with other numbers."""
    def numbered(add, twisted=False):
        return " ".join(str(i % 3000 + add + (twisted and i // 3000)) if i % 5 == 0 else w for i, w in enumerate(words))

    words = prose(1, 10_000)
    bench = spark.createDataFrame([(1, numbered(0))], "item_id long, text string")
    texts = [(1, numbered(0)), (2, numbered(70_000)), (3, numbered(70_000, twisted=True)), (4, " ".join(prose(2, 10_000)))]
    got = {r["doc_id"]: r["share"] for r in decontamination.contaminated(
        spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert got == {1: 1.0, 2: 1.0}


def test_contamination_with_changed_slots(spark, docs):
    """Made-up question: copied, asked with other values, and with values that do not correspond."""
    texts = [(1, f"Some words first. {QUESTION} and more."), (2, QUESTION.replace("120", "75").replace("Boston", "Denver").replace("35", "9")),
             (3, QUESTION.replace("120", "75", 1)), (4, None), (5, ""), (6, " ".join(prose(1, 300)))]
    bench = spark.createDataFrame([(10, QUESTION), (11, None), (12, "too short"), (10, QUESTION)], "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), bench)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(1, 10), (2, 10)}
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0


SHOP = ("On Monday the shop sold 12 boxes of red apples for 30 dollars. On Tuesday the shop sold 15 boxes of red apples for 45 dollars. "
        "How much did each box cost on the two days?")


def leaks(spark, item: str, *texts: str) -> list[int]:
    """Which of the texts hold the item."""
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame([(1, item)], "item_id long, text string"))
    return sorted(r["doc_id"] for r in found.collect())


def test_each_occurrence_of_an_item_is_judged_alone(spark):
    """Made-up question with two sentences of one template: copied, copied and asked again, and one sentence of it."""
    again = SHOP.replace("12", "20").replace("30", "70")
    assert leaks(spark, SHOP, SHOP, f"{SHOP} {again}", "On Friday the shop sold 9 boxes of red apples for 20 dollars.") == [0, 1]


def test_items_full_of_numbers(spark):
    """Made-up question: copied, asked with other numbers, in capitals, and a mere list of numbers."""
    numbers = [4, 8, 15, 16, 23, 42, 57, 61, 70, 77, 81, 85, 90, 93]
    item = f"Find the median of {', '.join(map(str, numbers))}"
    other = ", ".join(str(n + 100) for n in numbers)
    assert leaks(spark, item, item, f"Find the median of {other}", item.upper(), f"Sizes: {other}, 7, 9, 11, 12") == [0, 1, 2]
    assert leaks(spark, item[item.index("4"):], item, other) == [0]


def test_names_that_begin_a_sentence(spark):
    """Made-up question, asked again with other names and numbers."""
    ask = lambda a, b, *n: (f"{a} buys {n[0]} pens for {n[1]} dollars. {b} buys {n[2]} pens less. {a} then gives {b} {n[3]} of her pens "
                            f"and keeps the others. How many pens has {b}?")
    assert leaks(spark, ask("Alice", "Ben", 12, 30, 9, 2), ask("Carla", "Deniz", 20, 44, 7, 3)) == [0]


def test_short_items_and_long_passages(spark):
    assert leaks(spark, "why do cats purr", "So why do cats purr at all?", "why do cats", "") == [0]
    item = prose(7, 500)
    assert leaks(spark, " ".join(item), " ".join(item[100:300]), " ".join(item[100:140])) == [0]


def test_personal_data_and_misses_confirmed_by_likes(spark, no_docs):
    """Made-up numbers and addresses; the cards are the usual test numbers."""
    texts = [(1, "mail a.b@ex.org, x@y or 10.0.0.256 and 10.0.0.1"), (2, "+1 (663) 555-6869 and 4111111111111111, later 4111111111111111 5500005555555559"),
             (3, None), (4, "+" * 3000), (5, "a" * 100_000), (6, "1" * 50_000)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(table, personal_data.train(table)).collect()}
    assert [s["kind"] for s in got[1]["certain"]] == ["email", "ip"]
    assert [(s["kind"], s["start"]) for s in got[2]["certain"]] == [("card", 22), ("phone", 0)]
    assert [(s["kind"], s["start"]) for s in got[2]["added"]] == [("card", 46)]
    assert all(not got[i]["certain"] for i in (3, 4, 5, 6))
    assert personal_data.find_personal_data(no_docs, personal_data.train(no_docs)).count() == 0


def test_personal_data_repeated_in_another_form(spark):
    """Made-up numbers and addresses."""
    texts = ["+1 (663) 555-6869, again 663 555 6869 or (663) 555-6869 but not 663 555 1234", "anna.k@example.org, also (anna.k@mailhost), not bob@mailhost", "@" * 3000 + " 1 2" * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["added"]]
           for r in personal_data.find_personal_data(table, personal_data.train(table)).collect()}
    assert got == {0: [("phone", "663 555 6869"), ("phone", "(663) 555-6869")], 1: [("email", "anna.k@mailhost")], 2: []}


def test_licenses_come_from_notices_or_folders(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "plain"), ("a/b/d.txt", "Licensed under the Apache License, Version 2.0."),
             ("z/e.txt", None), ("a/x/LICENSE", "Licensed under CC BY-NC 4.0."), ("a/x/y/f.txt", ""), ("g.txt", "a driving licence is needed here")]
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(
        spark.createDataFrame(files, "path string, text string"), licenses.common_notices(spark)).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c.txt": ("MIT", "a"), "a/b/d.txt": ("Apache-2.0", None), "z/e.txt": (None, None),
                   "a/x/LICENSE": ("CC-BY-NC-4.0", None), "a/x/y/f.txt": ("CC-BY-NC-4.0", "a/x"), "g.txt": (None, None)}


def test_licenses_of_whole_files_and_headers(spark):
    """Made-up holders above licence texts without a title line."""
    body = lambda name: (licenses.TEXTS / f"{name}.txt").read_text()
    mit = body("MIT").split("\n", 2)[2]
    apache = next(n for name, n in licenses.NOTICES if name == "Apache-2.0" and len(n) > 200).replace(". ", ".\n# ")
    files = [("a/LICENSE", f"Copyright (c) 2020 Ann Example\n{mit}"), ("a/x.py", "x = 1"), ("b/LICENSE.txt", f"Copyright Ex Inc. All rights reserved.\n\n{body('BSD-3-Clause')}"),
             ("c/y.py", f"# Copyright Ex Inc. All Rights Reserved.\n# {apache}\ny = 2"), ("c/z.py", "# Copyright Ex Inc. All Rights Reserved.\nz = 3"),
             ("d/e.py", "# " + mit.replace("\n", "\n# ") + "\ne = 4"), ("e/COPYING", body("GPL-3.0")), ("f/LICENSE", "You may look at this text, but the dog may not.")]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string"), licenses.common_notices(spark)).collect()}
    assert got == {"a/LICENSE": "MIT", "a/x.py": "MIT", "b/LICENSE.txt": "BSD-3-Clause", "c/y.py": "Apache-2.0", "c/z.py": "Proprietary", "d/e.py": "MIT",
                   "e/COPYING": "GPL-3.0", "f/LICENSE": None}


def test_pipeline_keeps_columns_and_drops_copies(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(prose(5, 60)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "copies"]
    texts = [(r["text"] or "").lower() for r in out.collect()]
    assert texts and len(texts) == len(set(texts)) and " ".join(prose(5, 60)) not in texts


def test_numbers_with_thousands_of_leading_zeros():
    text = "0" * 5000 + ".1.2.3 and " + "0" * 5000 + "256.1.2.3"
    assert personal_data.pattern_spans(text) == [(1, 0, 5006)]
