"""Licence scan: sparse TF-IDF matching of licence notices, and inheritance along directories.

Sentences that speak of a licence, whole comment headers and whole licence files are compared with
short notices and full licence texts by the cosine of their TF-IDF vectors. A file with a match has
that licence; "All rights reserved" counts only where no other licence matches. A file without one inherits from the nearest
directory above it, its own included, that holds a licence file (``LICENSE``, ``COPYING``, ...).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import text_or_empty
from marketlens.session import materialize

LEAST_COSINE = 0.6
# For headers and licence files: long legal texts share many words.
LEAST_TEXT_COSINE = 0.85
RESERVED = "Proprietary"
# Customary short notices of common licences, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (RESERVED, "All rights reserved."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
     'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
     "See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that "
     "it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
     "General Public License for more details. You should have received a copy of the GNU General Public License along with this program. "
     "If not, see <https://www.gnu.org/licenses/>."),
)
# Full licence texts, one file per SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
_SPEAKS = "(?i)licen[sc]e|spdx|rights reserved"
# The comment lines that a file begins with, a first line for the shell included.
_HEADER = r"^\s*((#|//|/\*|\*|--|;|%|<!--)[^\n]*(\n\s*|$))++"
_LICENCE_FILE = "(?i)^(licen[sc]e|copying|notice)([.-].*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}.-]+|[.-]+(?=\\s|$)"), lambda t: t != "")


def _is_licence_file() -> Column:
    return F.element_at(F.split("path", "/"), -1).rlike(_LICENCE_FILE)


def notice_matches(files: DataFrame, notices: DataFrame) -> DataFrame:
    """(path, license, cosine): the best match of a file's notices, header and, for a licence file, whole text.

    Whole texts go before single sentences, and ``RESERVED`` comes last. Equal lines are compared once, whatever the number of files that hold them. Rarity is counted
    over distinct lines and notices. Ties go to the first licence by name.
    """
    sentences = (files.where(text_or_empty().rlike(_SPEAKS)).select("path", F.explode(F.split("text", "\n")).alias("line"))
                        .where(F.col("line").rlike(_SPEAKS)).select("path", F.explode(F.filter(F.split("line", "(?<=[.!?])\\s+"), lambda s: s.rlike(_SPEAKS))).alias("line")))
    whole = files.select("path", F.when(_is_licence_file(), text_or_empty()).otherwise(F.regexp_extract(text_or_empty(), _HEADER, 0)).alias("line")).where("line <> ''")
    lines = materialize(sentences.withColumn("whole", F.lit(False)).unionByName(whole.withColumn("whole", F.lit(True))))
    said = lines.select("line").distinct().select("line", F.explode(_terms(F.col("line"))).alias("term"))
    known = notices.select("license", "notice", F.explode(_terms(F.col("notice"))).alias("term"))
    texts = lines.select("line").distinct().unionByName(notices.select(F.col("notice").alias("line"))).count()
    rarity = materialize(said.unionByName(known.select(F.col("notice").alias("line"), "term")).groupBy("term").agg(
        F.log1p(F.lit(float(texts)) / F.count_distinct("line")).alias("idf")))
    weigh = lambda df, *keys: df.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")).join(rarity, "term").select(
        *keys, "term", (F.col("tf") * F.col("idf")).alias("w"))
    ours, theirs = materialize(weigh(said, "line")), materialize(weigh(known, "license", "notice"))
    length = lambda df, name, *keys: df.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") ** 2)).alias(name))
    dots = ours.join(F.broadcast(theirs.withColumnRenamed("w", "v")), "term").groupBy("line", "license", "notice").agg(
        F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = dots.join(length(ours, "a", "line"), "line").join(F.broadcast(length(theirs, "b", "license", "notice")), ["license", "notice"]).select(
        "line", "license", (F.col("dot") / F.col("a") / F.col("b")).alias("cosine")).where(F.col("cosine") >= LEAST_COSINE)
    order = F.struct((F.col("license") == RESERVED).alias("reserved"), (~F.col("whole")).alias("part"), (-F.col("cosine")).alias("cost"), "license")
    matches = lines.join(scored, "line").where(~F.col("whole") | (F.col("cosine") >= LEAST_TEXT_COSINE))
    return matches.groupBy("path").agg(F.min(order).alias("m")).select("path", "m.license", (-F.col("m.cost")).alias("cosine"))


def scan_licenses(files: DataFrame, notices: DataFrame) -> DataFrame:
    """``files`` (unique path, text, other columns) with license, cosine and ``inherited_from``.

    Files without a notice and without a licensed directory above get nulls. ``inherited_from`` is
    null where the licence is the file's own. Null texts hold no notice.
    """
    own = materialize(notice_matches(files, notices))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = own.where(_is_licence_file()).groupBy(folder.alias("folder")).agg(
        F.min_by("license", "path").alias("folder_license"))
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size("steps") - 1), lambda n: F.array_join(F.slice("steps", 1, n), "/"))
    bare = files.select("path", steps.alias("steps")).join(own, "path", "left_anti")
    inherited = bare.select("path", F.posexplode(above).alias("depth", "folder")).join(licensed, "folder").groupBy("path").agg(
        F.max_by(F.struct("folder", "folder_license"), "depth").alias("up"))
    found = materialize(own.select("path", "license", "cosine", F.lit(None).cast("string").alias("inherited_from")).unionByName(
        inherited.select("path", F.col("up.folder_license").alias("license"), F.lit(None).cast("double").alias("cosine"), F.col("up.folder").alias("inherited_from"))))
    return files.drop("license", "cosine", "inherited_from").join(found.hint("shuffle_hash"), "path", "left")


def common_notices(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts as (license, notice)."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame([*NOTICES, *texts], "license string, notice string")
