"""Finding documents and notices that are a known software licence, by the digest of their whole text."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, as pattern and replacement, on lower-case text.
SPELLINGS = {
    r"\blicence": "license",
    r"\bsub-license": "sublicense",
    r"\bnon-(commercial|infringement)": "non$1",
    r"\bcopyright holder": "copyright owner",
    r"\b(?:released|distributed|published) under\b": "licensed under",
    r"\b(?:v\.? ?|ver\.? ?|version )(?=\d)": "version ",
    r"https?://": "",
}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\b(?=[^\n]*(?:\d{4}|\(c\)|©))|\(c\) |© ?\d{4}|all rights reserved\W*$)[^\n]*$"


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, punctuation and case, in one spelling; line breaks stay."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for pattern, replacement in SPELLINGS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digest(canonical_text: Column) -> Column:
    """What equal texts share, however their lines are broken."""
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def paragraphs(canonical_text: Column) -> Column:
    """What stands between empty lines."""
    return F.filter(F.split(canonical_text, r"\n\s*\n"), lambda p: F.trim(F.translate(p, "\n", " ")) != "")


#: Titles that the whole text of a licence, the first part of its file, often has.
TITLES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "ISC": ["ISC License", "The ISC License"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Zlib": ["zlib License", "The zlib License"],
}
#: What follows this line, on how to apply a licence, is often left out.
LAST_LINE = "END OF TERMS AND CONDITIONS"


def known_licences(spark: SparkSession) -> DataFrame:
    """The texts and notices that come with this package, whole and by paragraph.

    ``licence`` and ``known`` (a digest) name a text. ``digest`` is that of its paragraph number ``place`` of
    ``size``, or of all of it as one.
    """
    texts = []
    for file in (files(__package__) / "licence_texts").iterdir():
        name = file.name.removesuffix(".txt")
        whole, *notices = file.read_text("utf-8").split("\n%%\n")
        forms = {whole, whole.partition(LAST_LINE)[0] + LAST_LINE} if LAST_LINE in whole else {whole}
        texts += [(name, text) for text in [*forms, *(f"{title}\n\n{form}" for title in TITLES.get(name, []) for form in forms), *notices]]
    rows = spark.createDataFrame(texts, "licence string, text string").select("licence", canonical(F.col("text")).alias("text"))
    rows = rows.groupBy(digest(F.col("text")).alias("known")).agg(F.min("licence").alias("licence"), F.min("text").alias("text"))
    one = rows.select("licence", "known", F.col("known").alias("digest"), F.lit(0).alias("place"), F.lit(1).alias("size"))
    parts = rows.select("licence", "known", F.size(paragraphs(F.col("text"))).alias("size"), F.posexplode(paragraphs(F.col("text"))).alias("place", "part"))
    return one.union(parts.where("size > 1").select("licence", "known", digest(F.col("part")), "place", "size"))


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``licence`` (of which the whole text is a copy, else null) and ``notices``.

    ``notices`` names, in order, the licences whose whole text or notice stands in one line or in one or more
    whole paragraphs (between empty lines) of the document. ``known`` is as ``known_licences`` returns it and
    goes to all tasks: it is a catalogue of licences, not a corpus. A null or empty text has neither. Every row
    is answered, whether or not its ``doc_id`` is null or repeated; other columns are ignored.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("version"), canonical(F.col("text")).alias("text"))
    loose = F.array_distinct(F.concat(F.array("text"), F.split("text", "\n")))
    parts = F.concat(
        F.transform(loose, lambda p: F.struct(p.alias("part"), F.lit(-1).alias("at"))),
        F.transform(paragraphs(F.col("text")), lambda p, i: F.struct(p.alias("part"), i.alias("at"))),
    )
    found = (
        rows.select("doc_id", "version", digest(F.col("text")).alias("whole"), F.explode(parts).alias("p"))
        .select("doc_id", "version", "whole", "p.at", digest(F.col("p.part")).alias("digest"))
        .join(F.broadcast(known), "digest")
        .where("size = 1 or at >= 0")
        # A text of several paragraphs is there if all of them are, one after the other.
        .groupBy("doc_id", "version", "whole", "known", "licence", "size", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.size(F.collect_set("place")).alias("places"))
        .where("places = size")
        .groupBy("doc_id", "version")
        .agg(
            F.max(F.when(F.col("known") == F.col("whole"), F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set("licence")).alias("notices"),
        )
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.version") == F.col("f.version"))
    none = F.array().cast("array<string>")
    return (
        rows.select("doc_id", "version").alias("d").join(found.alias("f"), same, "left").select("d.doc_id", "licence", F.coalesce("notices", none).alias("notices"))
    )
