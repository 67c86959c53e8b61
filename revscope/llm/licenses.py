"""License scans by canonical digest lookup.

Texts are brought to one canonical form (lower case, one spelling, no punctuation, no
copyright lines) and whole canonical texts are looked up among the digests of known license
texts and notices. A document is looked up as a whole, by paragraphs and line by line, since
most documents carry their license as a notice of one or several lines.

The full texts stand in ``license_texts``, one file for each license.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.staging import if_small, staged, text_of
from revscope.plans import tables

#: Spellings that license texts use for the same word: (pattern, canonical form).
SPELLINGS = [
    (r"\blicence(s|d)?\b", "license$1"),
    (r"\blicensor s\b", "licensors"),
    (r"\bcopyright (?:holder|owner)s?\b", "copyright holder"),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bsub license", "sublicense"),
    (r"\bcreative commons\b", "cc"),
    (r"\bv(?:er(?:sion)?)? ?(?=\d)", "version "),
    (r"\bhttps\b", "http"),
    (r"\bneither the names? of .{1,100}? nor the names? of", "neither the name of the copyright holder nor the names of"),
    (r"\b(?:51 franklin st|59 temple pl|675 mass)\w*+ .{1,50}? (?:02139|02111 1307|02110 1301)(?: usa)?\b", "fsf"),
]

#: Lines that name who holds the copyright. Lines of running text that begin with the word stay.
COPYRIGHT_LINE = (
    r"(?im)^\W*(?:copyright\W+(?:c\)|\d{4}|yyyy|year|by\b|(?-i:[A-Z])(?!older|wner|otice|aw\b|icen[sc]e|nd\b|r\b|reaty))"
    r"|\(c\)\W*\d{4}|©|all rights reserved\W*$)[^\n]*$"
)
#: What stands between paragraphs: lines without letters and digits, such as the bare marks of a comment.
BETWEEN_PARAGRAPHS = r"(?>\R)(?:[^\p{L}\p{N}\r\n]*+(?>\R))+"

#: The usual one-line notices, by SPDX-style identifier. {v} stands for each version.
NOTICES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License", "MIT License", "SPDX-License-Identifier: MIT"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License", "ISC License", "SPDX-License-Identifier: ISC"],
    "BSD-{v}-Clause": ["Licensed under the BSD {v}-Clause License", "Released under the BSD {v}-Clause License", "BSD {v}-Clause License", "SPDX-License-Identifier: BSD-{v}-Clause"],
    "Apache-{v}": ["Licensed under the Apache License, Version {v}", "Released under the Apache License, Version {v}", "Apache License, Version {v}", "SPDX-License-Identifier: Apache-{v}"],
    "MPL-{v}": ["Licensed under the Mozilla Public License, Version {v}", "This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}", "SPDX-License-Identifier: MPL-{v}"],
    "GPL-{v}": ["This work is licensed under the GNU General Public License, version {v}", "Licensed under the GNU General Public License, version {v}", "Released under the GNU General Public License, version {v}", "GNU General Public License, version {v}", "Licensed under the GNU GPL v{v}"],
    "LGPL-{v}": ["This work is licensed under the GNU Lesser General Public License, version {v}", "Licensed under the GNU Lesser General Public License, version {v}"],
    "AGPL-{v}": ["This work is licensed under the GNU Affero General Public License, version {v}", "Licensed under the GNU Affero General Public License, version {v}"],
    "CC0-{v}": ["Licensed under CC0 {v}", "Released under CC0 {v}", "CC0 {v} Universal"],
} | {
    f"CC-{kind}-{{v}}": [f"Licensed under CC {kind} {{v}}", f"This work is licensed under CC {kind} {{v}}", f"Released under CC {kind} {{v}}", f"SPDX-License-Identifier: CC-{kind}-{{v}}"]
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}

_GNU = "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} License"
_GNU_LATER = f"{_GNU} as published by the Free Software Foundation; either version {{v}} of the License, or (at your option) any later version."
_GNU_ONLY = [
    f"{_GNU} as published by the Free Software Foundation; version {{v}} of the License.",
    f"{_GNU} as published by the Free Software Foundation, version {{v}}.",
    f"{_GNU} version {{v}} as published by the Free Software Foundation.",
]
_UNLESS_FILE = '(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'

#: The usual notices of several lines at the head of files: the paragraph that names the license.
HEADERS = {
    "Apache-2.0": [
        f"{start} the Apache License, Version 2.0 {_UNLESS_FILE}{url}"
        for start in (
            "Licensed under",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
            "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under",
        )
        for url in ("", " http://www.apache.org/licenses/LICENSE-2.0")
    ],
    "MPL-1.1": [f"The contents of this file are subject to the Mozilla Public License Version 1.1 {_UNLESS_FILE} http://www.mozilla.org/MPL/"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
} | {
    f"{name}-{v}": [
        text.format(what=what, kind=kind, v=v)
        for text in (_GNU_LATER, *_GNU_ONLY)
        for what in ("program", "library", "file", "software")
    ]
    for name, kind, versions in (
        ("GPL", "General Public", ["1", "2", "3"]),
        ("LGPL", "Library General Public", ["2"]),
        ("LGPL", "Lesser General Public", ["2.1", "3"]),
        ("AGPL", "Affero General Public", ["3"]),
    )
    for v in versions
}

#: Headings that often stand above the short texts.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "BSD License", "The BSD License"],
}
#: Licenses that the first paragraph of their text tells from all others.
TOLD_BY_OPENING = ("MIT", "ISC", "Apache", "MPL", "GPL", "LGPL")

#: Versions in use, by the start of the identifier; others have none.
VERSIONS = {
    "BSD": ["2", "3"],
    "Apache": ["1.1", "2.0"],
    "MPL": ["1.1", "2.0"],
    "GPL": ["1", "2", "3"],
    "LGPL": ["2", "2.1", "3"],
    "AGPL": ["3"],
    "CC0": ["1.0"],
    "CC": ["1.0", "2.0", "2.5", "3.0", "4.0"],
}


def known_notices(spark: SparkSession) -> DataFrame:
    """``license, text``: the notices above with their versions filled in."""
    rows = [
        (name.format(v=v), text.format(v=v))
        for name, texts in NOTICES.items()
        for v in VERSIONS.get(name.split("-")[0], [""])
        for text in texts
    ]
    return spark.createDataFrame(rows, "license string, text string")


def _full_texts() -> list[tuple[str, str]]:
    """License and text: whole, under each heading, without what follows the terms, and the opening."""
    rows = []
    for file in resources.files("revscope.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts = [text, terms, terms + end]
        if name.startswith("BSD"):  # its conditions are numbered or not
            texts.append(re.sub(r"(?m)^\d\. ", "", text))
        texts += [f"{heading}\n\n{t}" for heading in HEADINGS.get(name, []) for t in texts]
        if name.split("-")[0] in TOLD_BY_OPENING:
            texts.append(re.split(r"\n\s*\n", text.strip())[0])
        rows += [(name, t) for t in texts]
    return rows


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text``: full license texts, and notices of one and of several lines."""
    rows = _full_texts() + [(name, text) for name, texts in HEADERS.items() for text in texts]
    return known_notices(spark).union(spark.createDataFrame(rows, "license string, text string"))


def canonical(text: Column) -> Column:
    """The form in which texts are compared; null becomes empty."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")
    text = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "))
    for pattern, form in SPELLINGS:
        text = F.regexp_replace(text, pattern, form)
    return F.btrim(F.regexp_replace(text, " {2,}", " "))


def scan_licenses(documents: DataFrame, known: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, licenses, n_matches, whole_text`` for every row of ``documents``.

    ``known`` holds ``license, text``; several texts may name one license, and one text may
    name several. ``licenses`` lists the distinct licenses found, in order; ``n_matches``
    counts the matches of lines, of paragraphs of several lines, and of the document as a whole
    (``whole_text``) when it has several lines. Paragraphs end at lines without letters and
    digits. A known text of several paragraphs is found only where it is the whole document. Null and empty texts carry no license. Rows that repeat an id share what
    is found in any of them.

    A null id is an id of its own. The known texts are a reference list: it is broadcast when
    small, and joined by its digests otherwise.
    """
    digests = staged(
        known.select(F.md5(canonical(F.col("text"))).alias("digest"), "license")
        .where((F.col("digest") != F.md5(F.lit(""))) & F.col("license").isNotNull())
        .distinct(),
        "known-licenses",
    )
    body, lines = text_of(text), F.split(text_of(text), r"\R")
    paragraphs = F.split(body, BETWEEN_PARAGRAPHS)
    several = F.filter(paragraphs, lambda p: p.rlike(r"[^\r\n][\r\n]+[^\r\n]"))
    units = F.concat(
        F.transform(lines, lambda line: F.struct(line.alias("text"), F.lit(False).alias("whole"))),
        F.when(
            F.size(paragraphs) > 1, F.transform(several, lambda p: F.struct(p.alias("text"), F.lit(False).alias("whole")))
        ).otherwise(F.array()),
        F.when(F.size(lines) > 1, F.array(F.struct(body.alias("text"), F.lit(True).alias("whole")))).otherwise(
            F.array()
        ),
    )
    found = (
        documents.select(F.struct(id).alias("row"), F.explode(units).alias("unit"))
        .where("unit.text <> ''")
        .select("row", "unit.whole", F.md5(canonical(F.col("unit.text"))).alias("digest"))
        .join(if_small(digests), "digest")
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set("license")).alias("licenses"),
            F.count("*").alias("n_matches"),
            F.max("whole").alias("whole_text"),
        )
    )
    return (
        documents.select(F.struct(id).alias("row"))
        .join(found, "row", "left")
        .select(
            F.col("row")[id].alias(id),
            F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
            F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
            F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
        )
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or holds the text of."""
    return scan_licenses(tables.load(spark, tables_dir, "documents"), known_licenses(spark))
