"""Licence notices in documents, by Dice coefficient over word bigrams.

Notices are full licence texts, the headers that licences ask for, and usual
short wordings. A text is one run of words, lower-cased and freed of
punctuation, so line and paragraph ends do not matter. Its spans of about a
notice's length are held against the notice by their distinct word bigrams.

Spans are tried only where they can match. Half of a notice's bigrams, the rarer
ones, are kept in a hash table with their places. A span that is similar enough
must hold a certain number of them, and where they stand in the text says where
the notice would start. Words put in or left out move that start, so starts count
together as far as a similar span can spread them, and spans also reach from one
such start to the end that another one gives. Of spans that overlap, the one
sharing most with its notice counts.

All of it is built-in column functions. Null and empty texts hold no notice; a
notice repeated in a document is counted, not listed again. A very long text is
scanned whole, as one row whose bigrams take 8 bytes a word.
"""

from __future__ import annotations

from collections import Counter
from math import ceil
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: Full texts by SPDX licence name, one file each.
TEXTS = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "notices").glob("*.txt"))}

#: Names that short wordings use.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3",
                 "AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 license"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0 Universal"],
    "CDDL-1.0": ["Common Development and Distribution License version 1.0", "CDDL 1.0"],
    "CDDL-1.1": ["Common Development and Distribution License version 1.1", "CDDL 1.1"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["GNU General Public License version 1"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1",
                 "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3",
                 "LGPL v3", "LGPLv3"],
    "MIT": ["MIT License", "MIT/Expat License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "PSF-2.0": ["Python Software Foundation License Version 2", "PSF License Version 2"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}

#: Creative Commons licences differ in these terms.
TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
         "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _code, _terms in TERMS.items():
    TEXTS[f"CC-{_code}-4.0"] = TEXTS["CC-BY-4.0"].replace("Attribution 4.0", f"{_terms} 4.0")
    for _version, _kind in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", f"Creative Commons {_terms} {_version}",
                                           f"a Creative Commons {_terms} {_version} {_kind} License"]


def _gnu(name: str, version: str, subject: str = "This program") -> str:
    return (f"{subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.")


#: Headers that licences ask for.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
     'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
     "the specific language governing permissions and limitations under the License."),
    *((licence, _gnu(name, version, subject)) for licence, name, version in (
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"))
      for subject in ("This program", "This library")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
     "2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the "
     "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
     "http://www.eclipse.org/legal/epl-v10.html"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
     "http://www.boost.org/LICENSE_1_0.txt)"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1. This license is copied below, and "
     "is also available with a FAQ at: https://scripts.sil.org/OFL"),
]

#: Known notices: ``(licence, text)``.
NOTICES = [*TEXTS.items(), *HEADERS,
           *((licence, f"{start} {name}") for licence, names in NAMES.items() for name in names
             for start in (("under",) if name.startswith("a ") else ("under", "under the", "License:"))),
           *((licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES)]

#: Slots of the hash table of rarer bigrams.
SLOTS = 1 << 16
#: Notices with at least so many bigrams also match in part: spans end where the shared bigrams do. In shorter
#: ones a single word, such as the version, tells licences apart.
LONG = 25


def _bigrams(text: str) -> str:
    """SQL for the hashed word bigrams of a text, in order."""
    return f"""transform(array(filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w != '')), w -> if(size(w) < 2,
        array(), transform(sequence(1, size(w) - 1), i -> xxhash64(w[i - 1], w[i]))))[0]"""


def _prepared(spark: SparkSession, notices: list[tuple[str, str]], similarity: float) -> tuple[DataFrame, DataFrame]:
    """The notices ``notice, licence, length, known``, and one row with the hash table of their rarer bigrams."""
    read = spark.createDataFrame(notices, "licence string, text string").selectExpr("licence", f"{_bigrams('text')} grams")
    rows = [r for r in read.distinct().collect() if r.grams]
    usual = Counter(g for r in rows for g in r.grams)
    known, slots = [], [[] for _ in range(SLOTS)]
    for n, (licence, grams) in enumerate(rows):
        own = Counter(grams)
        need = ceil(similarity * len(own) / (2 - similarity) - 1e-9)  # that a similar span shares at least
        count = max(len(own) - need + 1, len(own) // 2)
        rare = set(sorted(own, key=lambda g: (own[g], usual[g], g))[:count])
        for at, gram in enumerate(grams):
            if gram in rare:
                rare.remove(gram)
                slots[gram % SLOTS].append((gram, n, at, need - len(own) + count, len(grams)))
        known.append((n, licence, len(grams), list(own)))
    return (spark.createDataFrame(known, "notice int, licence string, length int, known array<bigint>"),
            spark.createDataFrame([(slots,)], "slots array<array<struct<gram: bigint, notice: int, at: int, least: int, length: int>>>"))


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]], similarity: float) -> DataFrame:
    """Licences that documents name: ``doc_id, licence, similarity, notices``.

    ``similarity`` is that of the closest of the document's ``notices`` spans
    for this licence. Where spans overlap, only one counts.
    """
    known, slots = _prepared(docs.sparkSession, notices, similarity)
    grams = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.expr(_bigrams("text")).alias("grams"))
    hits = grams.withColumn("slots", F.array(slots.scalar())).withColumn("hits", F.expr(f"""transform(slots, s ->
        flatten(filter(transform(grams, (g, i) -> transform(filter(s[int(pmod(g, {SLOTS}))], e -> e.gram = g),
            e -> struct(e.notice, e.at, e.least, e.length, i - e.at AS start))), x -> size(x) > 0)))[0]""")).drop("slots")
    room = (2 - similarity) / similarity - 1  # words put in, as a share of the notice
    # Starts in steps of a fiftieth of the notice; a step is tried if enough rarer bigrams start within reach of it.
    step = "greatest(h[0].length div 50, 1)"
    likely = F.expr(f"""filter(transform(array_distinct(hits.notice), n -> transform(array(filter(hits, h -> h.notice = n)), h ->
        struct(n AS notice, if(size(array_distinct(h.at)) < h[0].least, array(), transform(filter(
            array_distinct(transform(h.start, x -> floor(x / {step}))), k -> size(array_distinct(filter(h, x ->
                abs(floor(x.start / {step}) - k) <= ceil(h[0].length * {room}D / {step})).at)) >= h[0].least),
            k -> transform(array(filter(h.start, x -> floor(x / {step}) = k)), x ->
                struct(array_min(x) AS first, array_max(x) AS last))[0])) AS starts))[0]), x -> size(x.starts) > 0)""")
    tried = hits.select("doc_id", "row", "grams", F.explode(likely).alias("likely")).select(
        "doc_id", "row", "grams", "likely.*").join(F.broadcast(known), "notice")
    spans = F.expr(f"""flatten(transform(starts, a -> transform(filter(starts, b -> b.first BETWEEN a.first AND a.first + length * {room}D),
        b -> struct(greatest(a.first, 0) AS low, least(b.last + length, size(grams)) AS high))))""")
    inside = "slice(grams, x.low + 1, x.high - x.low)"
    ends = f"""if(length < {LONG}, x, transform(array({inside}), g -> struct(
        int(x.low + array_position(g, array_intersect(g, known)[0]) - 1) AS low,
        int(x.high - array_position(reverse(g), array_intersect(reverse(g), known)[0]) + 1) AS high))[0])"""
    compared = F.expr(f"""transform(transform(spans, x -> {ends}), x -> transform(array(array_distinct({inside})), g ->
        transform(array(size(array_intersect(g, known))), n -> struct(n AS shared,
            2 * n / (size(g) + size(known)) AS similarity, licence, x.low, x.high))[0])[0])""")
    found = (tried.withColumn("spans", spans).select("doc_id", "row", F.explode(compared).alias("span"))
             .where(F.col("span.similarity") >= similarity).groupBy("row").agg(
                 F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_set("span"), asc=False).alias("spans")))
    apart = F.expr("""aggregate(spans, filter(spans, x -> false), (kept, x) -> if(
        exists(kept, k -> k.low < x.high AND x.low < k.high), kept, concat(kept, array(x))))""")
    return (found.select("doc_id", F.explode(apart).alias("span")).groupBy("doc_id", "span.licence")
            .agg(F.max("span.similarity").alias("similarity"), F.count("*").alias("notices")))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in all documents, to respect their terms before training."""
    return licence_notices(table(spark, base_dir, "documents"), NOTICES, 0.8)
