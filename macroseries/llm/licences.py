"""Licence notices, found by the digest of their canonical text.

A text and each of its lines are brought to a canonical form: small letters,
no copyright lines, one spelling of words that have several, and no
punctuation.  The digest of the whole form is then joined to the digests of
known licences, so a match means an equal text, not a similar one.  The full
texts lie in the folder ``licence_texts``, each named by its identifier.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macroseries.sources.tables import read_table

#: Spellings that licence texts use for the same words, without punctuation.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "copyright holder": "copyright owner",
    " v2": " version 2", " v3": " version 3", "https": "http",
}

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence identifiers with short texts and usual one-line notices.
KNOWN = [
    ("MIT", MIT_TEXT),
    ("MIT", "MIT License\n\n" + MIT_TEXT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC_TEXT),
    ("ISC", "ISC License\n\n" + ISC_TEXT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


#: Where the terms of a full text end; what follows tells how to apply them.
APPENDIX = re.compile(r"^\W*(?:END OF TERMS AND CONDITIONS|ADDENDUM: How to use|EXHIBIT A\b)", re.M | re.I)
TITLES = {"BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}

#: Lines that name the owner, not those of a licence's terms that happen to begin alike.
OWNER = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[ \t:]+(?!(?:notices?|holders?|owners?|ownership|laws?|licen[cs]es?|and|or|permission|on|interests?|disclaimer|treaty|if|are|is|of|in|to"
    r"|statements?|doctrines?|line|also|the (?:software|library|program))\b)\S|\(c\)(?=[^\n]*\b(?:19|20)\d\d\b)|©|all rights reserved\W*$)[^\n]*$"
)


def known_texts() -> list[tuple[str, str]]:
    """``KNOWN`` and all full texts, with and without title and appendix."""
    found = list(KNOWN)
    for path in files("macroseries.llm").joinpath("licence_texts").iterdir():
        licence, text = path.name.removesuffix(".txt").split("_")[0], path.read_text("utf-8")
        found.append((licence, text))
        if licence in TITLES:
            found.append((licence, f"{TITLES[licence]}\n\n{text}"))
        if appendix := APPENDIX.search(text):
            found.append((licence, text[: appendix.start()]))
            if "END OF TERMS" in appendix[0]:
                found.append((licence, text[: appendix.end()]))
    return found


def canonical(text: Column) -> Column:
    """The form of a text by which licences are compared; empty if it has no
    letters or digits outside the lines that name its owner."""
    text = F.regexp_replace(F.lower(text), OWNER, "")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """``digest`` and ``licence`` of each known text."""
    rows = spark.createDataFrame(known, "licence string, text string")
    return rows.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (sorted, joined by commas), ``n_notices``, the
    lines that are a known notice, and ``whole_text``, whether the document is
    nothing but a licence.

    Null and empty texts have none.  Rows that share an id give one row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    units = docs.select("doc_id", F.posexplode(F.concat(F.array(text), F.when(F.size(lines) > 1, lines).otherwise(F.array().cast("array<string>")))).alias("place", "unit"))
    found = units.select("doc_id", "place", F.sha2(canonical(F.col("unit")), 256).alias("digest")).join(known, "digest", "left")
    whole = (F.col("place") == 0) & F.col("licence").isNotNull()
    return (
        found.where((F.col("place") == 0) | F.col("licence").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.concat_ws(",", F.array_sort(F.collect_set("licence"))).alias("licences"),
            F.count(F.when(F.col("place") > 0, F.col("licence"))).alias("n_notices"),
            F.max(whole).alias("whole_text"),
        )
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states or consists of."""
    return find_licences(read_table(spark, root, "documents"), known_digests(spark, known_texts()))
