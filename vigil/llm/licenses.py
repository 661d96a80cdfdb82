"""Licences of files: licence texts found by TF-IDF cosine, or inherited from the nearest directory.

All of it is DataFrame expressions: lines, paragraphs, file headers and whole licence files are
compared with templates, and directories are joined by path.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences by which files state their licence, and titles of long licence texts, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": [
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "GPL-2.0": [
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
}
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
#: Full texts of short licences without their copyright lines.
TEXTS = {
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_THIRD + _BSD_DISCLAIMER,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
}


def templates() -> dict[str, list[str]]:
    """Notices and texts of each licence, and the first paragraph of those that no other begins with."""
    found = {name: list(notices) for name, notices in NOTICES.items()}
    for name, text in TEXTS.items():
        found.setdefault(name, []).append(text)
    for name in ("ISC", "MIT"):
        found[name].append(TEXTS[name].strip().split("\n\n")[0])
    return found


LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)"
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+)"
TERM = r"[^a-z0-9]+"
#: What comments put before their text, and the lines of a comment.
MARKER, COMMENT = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+)?[ \t]*", r"^[ \t]*(?:#|//|/?\*|--|;|%|$)"


def notice_weights(notices: dict[str, list[str]]) -> tuple[list[tuple[str, str, float]], dict[str, float], float]:
    """The notices as (license, term, weight), the idf of known terms, and that of others.

    A term counts once in a text.  Its weight is the part it adds to the cosine with a text, times that text's length.
    """
    texts = [(name, {t for t in re.split(TERM, text.lower()) if t}) for name, all_of in notices.items() for text in all_of]
    seen = Counter(t for _, terms in texts for t in terms)
    idf = {t: math.log((1 + len(texts)) / n) for t, n in seen.items()}
    rows = []
    for i, (name, terms) in enumerate(texts):
        norm = math.sqrt(sum(idf[t] ** 2 for t in terms))
        rows += [(f"{i}:{name}", t, idf[t] ** 2 / norm) for t in sorted(terms)]
    return rows, idf, math.log(1 + len(texts))


def telling_terms(vectors: list[tuple[str, str, float]], min_cosine: float) -> list[str]:
    """Terms of which any text has at least one if its cosine with a notice reaches ``min_cosine``.

    The cosine is at most the length of the notice's vector over the shared terms.
    """
    found, left = set(), {notice: 1.0 for notice, _, _ in vectors}
    total = Counter()
    for notice, _, weight in vectors:
        total[notice] += weight
    # Long words first: short ones are in most texts.
    for notice, term, weight in sorted(vectors, key=lambda v: (len(v[1]) <= 3, -v[2])):
        if left[notice] >= min_cosine**2 - 1e-9:
            found.add(term)
            left[notice] -= weight / total[notice]
    return sorted(found)


def passages(path: Column, text: Column) -> Column:
    """What is compared of a file: its lines, its paragraphs, and its header or, of a licence file, the whole text."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT)), True)
    header = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int")), "\n"))
    whole = F.when(F.coalesce(F.element_at(F.split(path, "/"), -1).rlike(LICENSE_FILE), F.lit(False)), text).otherwise(header)
    return F.concat(lines, F.split(F.regexp_replace(text, MARKER, ""), r"\n\n+"), F.array(whole))


def stated_licenses(files: DataFrame, notices: dict[str, list[str]], min_cosine: float) -> DataFrame:
    """The best-matching notice of each path that has one: path, license, cosine."""
    vectors, idf, other = notice_weights(notices)
    spark: SparkSession = files.sparkSession
    weights = spark.createDataFrame(vectors, "notice string, term string, weight double")
    idfs = spark.createDataFrame(list(idf.items()), "term string, idf double")
    telling, known = (F.array(*map(F.lit, terms)) for terms in (telling_terms(vectors, min_cosine), sorted(idf)))

    def terms(passage: Column) -> Column:
        return F.array_distinct(F.filter(F.split(passage, TERM), lambda t: t != ""))

    def may_match(terms: Column) -> Column:
        # Other terms weigh most, so a text that is mostly made of them is far from any notice.
        shared = F.size(F.array_intersect(terms, known))
        return F.arrays_overlap(terms, telling) & (shared >= min_cosine**2 * F.size(terms))

    files = files.where(F.arrays_overlap(F.split(F.lower("text"), TERM), telling))
    found = files.select("path", F.explode(F.filter(F.transform(passages(F.col("path"), F.lower("text")), terms), may_match)).alias("terms"))
    weighed = found.select("path", F.xxhash64("terms").alias("passage"), F.explode("terms").alias("term")).distinct().join(F.broadcast(idfs), "term", "left")
    norms = weighed.groupBy("path", "passage").agg(F.sqrt(F.sum(F.pow(F.coalesce("idf", F.lit(other)), F.lit(2)))).alias("norm"), F.collect_list("term").alias("terms"))
    scored = (
        norms.select("path", "passage", "norm", F.explode("terms").alias("term"))
        .join(F.broadcast(weights), "term")
        .groupBy("path", "passage", "notice").agg(F.round(F.sum("weight") / F.first("norm"), 9).alias("cosine"))
        .where(F.col("cosine") >= min_cosine)
    )
    best = scored.groupBy("path").agg(F.max(F.struct("cosine", "notice")).alias("best"))
    return best.select("path", F.substring_index("best.notice", ":", -1).alias("license"), "best.cosine")


def file_licenses(files: DataFrame, *, path_col: str = "path", text_col: str = "text",
                  notices: dict[str, list[str]] | None = None, min_cosine: float = 0.75) -> DataFrame:
    """The licence of each path: path, license, cosine, license_dir.

    A file has the licence that an SPDX line names.  Otherwise it has that of the template
    (``notices``, by default ``templates()``) which one of its lines or paragraphs, its header comment or, of a licence
    file, its whole text matches best, at a cosine of ``min_cosine`` or more; the whole text is searched.  Any other file inherits that of the
    nearest directory above it with a licence file (LICENSE, COPYING or NOTICE); then
    ``license_dir`` names the directory, and ``cosine`` is null.  Without either, the
    licence is null.

    Rows with the same path are one file, also those without a path, which inherit nothing.
    Ties go to the later notice.  An empty or null text states no licence.
    """
    files = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
    stated = stated_licenses(files, notices or templates(), min_cosine)
    named = F.regexp_extract(F.coalesce("text", F.lit("")), SPDX, 1)
    named = files.select(F.col("path").alias("of"), named.alias("named")).where("named <> ''").groupBy("of").agg(F.min("named").alias("named"))
    stated = stated.join(named, F.col("path").eqNullSafe(F.col("of")), "full").select(
        F.coalesce("path", "of").alias("path"), F.coalesce("named", "license").alias("license"), F.when(F.col("named").isNull(), F.col("cosine")).alias("cosine"))
    paths = files.select("path").distinct()
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    granted = (
        stated.where(F.element_at(parts, -1).rlike(LICENSE_FILE))
        .groupBy(directory.alias("license_dir")).agg(F.max(F.struct(F.coalesce("cosine", F.lit(2.0)), "license"))["license"].alias("inherited"))
    )
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    own = paths.join(stated.withColumnRenamed("path", "of"), F.col("path").eqNullSafe(F.col("of")), "left").drop("of")
    nearest = (
        own.where("license IS NULL AND path IS NOT NULL")
        .select(F.col("path").alias("of"), F.explode(above).alias("license_dir"))
        .join(granted, "license_dir")
        .groupBy("of").agg(F.max(F.struct(F.length("license_dir"), "license_dir", "inherited")).alias("nearest"))
    )
    return own.join(nearest, F.col("path") == F.col("of"), "left").select(
        F.col("path").alias(path_col),
        F.coalesce("license", "nearest.inherited").alias("license"),
        "cosine",
        F.col("nearest.license_dir").alias("license_dir"),
    )
