"""Texts that are a known licence, or hold a known licence notice as a line.

Both sides are brought to one canonical form (case, punctuation, copyright lines
and equivalent spellings) and compared by the digest of the entire text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One-line notices in common use.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
                   "Released under the Apache License 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "Licensed under the GNU General Public License v3.0", "SPDX-License-Identifier: GPL-3.0-only"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["Released under CC0 1.0", "This work is dedicated to the public domain under CC0 1.0"],
}
#: Spellings that make no difference: a pattern and what it becomes.
SPELLINGS = [
    (r"licen[cs]", "licens"), (r"\b(non|sub) (?=infring|licens|commercial)", "$1"), (r"isation", "ization"),
    (r"\b(fav|hon|lab|col|behavi)our", "$1or"), (r"acknowledgement", "acknowledgment"),
    (r"judgement", "judgment"), (r"per cent", "percent"), (r"owner\b", "holder"), (r"\bwhilst\b", "while"),
]
# A line that states who holds the copyright: with a year or sign, or with nothing but a name.
# Others may begin with the word too where a licence's text is wrapped.
_COPYRIGHT_LINE = (r"(?im)^[^\p{L}\n(©]*(?:(?:copyright[\s:]*(?:\(c\)|©|[<\[]|[0-9]{4})|\(c\)|©)[^\n]*|all rights reserved\W*"
                   r"|(?-i:Copyright(?: by)?(?: \p{Lu}[\p{L}.-]*,?)+))$")
# A first line that names the licence. What follows is the licence, with or without it.
_TITLE = r"\A\s*[^\n]{0,60}\blicense\b[^\n]{0,30}\n\s*(?=\S)"


def canonical(text: Column) -> Column:
    """The text's canonical form; line breaks stay.

    Copyright lines go, letters are lower-cased, all but letters and digits counts
    as one space, and equivalent spellings are brought to one.
    """
    form = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _COPYRIGHT_LINE, ""))
    form = F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, spelling in SPELLINGS:
        form = F.regexp_replace(form, pattern, spelling)
    return form


def _untitled(form: Column) -> Column:
    return F.regexp_replace(form, _TITLE, "")


def _digest(form: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(form, r"\s+", " ")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences and notices of this package: ``license_id``, ``text``."""
    folder = resources.files("quartercast.llm") / "license_texts"
    rows = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(folder.iterdir(), key=str)]
    rows += [(license_id, text) for license_id, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``digest``, ``license_id`` and ``notices`` of every document.

    ``license_id`` names the licence that the entire text is, if any; ``notices``
    lists, in order and without repeats, licences whose notice is a whole line of
    the text. A title line makes no difference. ``known`` has ``license_id`` and
    ``text``; the package's own by default. An empty text, NULL or nothing but copyright
    lines, is no licence.
    """
    # Each notice of the package has one of these words, so other lines need no digest.
    may_be_notice = "licens|released|dedicated" if known is None else ""
    known = known if known is not None else known_licenses(docs.sparkSession)
    empty = _digest(F.lit(""))
    digests = (known.where("license_id IS NOT NULL").select(_digest(_untitled(canonical(F.col("text")))).alias("digest"), "license_id")
               .where(F.col("digest") != empty).groupBy("digest").agg(F.min("license_id").alias("license_id")))
    forms = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical(F.col("text")).alias("form"))
    lines = F.filter(F.split("form", "\n"), lambda line: line.rlike(may_be_notice))
    units = forms.select("doc_id", "row", F.posexplode(F.concat(
        F.array(_digest(_untitled(F.col("form")))), F.transform(lines, _digest))).alias("place", "digest"))
    whole = F.col("place") == 0
    return (units.join(digests, "digest", "left").groupBy("row", "doc_id")
            .agg(F.max(F.when(whole, F.col("digest"))).alias("digest"),
                 F.max(F.when(whole, F.col("license_id"))).alias("license_id"),
                 F.array_sort(F.collect_set(F.when(~whole, F.col("license_id")))).alias("notices"))
            .drop("row"))
