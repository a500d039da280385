"""Recognising licence texts by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Lines that differ between copies of one licence: who holds the copyright.
#: A sign, a year or a placeholder tells them from lines of the licence's body
#: that happen to start with the word.
COPYRIGHT_LINES = (r"(?m)^[ \t#*/;-]*(?:copyright[: \t#*/;-]*(?:\(c\)|©|[0-9<\[{])"
                   r"|(?:\(c\)|©)[ \t#*/;-]*(?:copyright\b|[0-9<\[{])"
                   r"|copyright\b[^\n]*\b(?:19|20)[0-9]{2}\b)[^\n]*")
#: Spellings that count as equal, applied to lower-case words.
SPELLINGS = (
    (r"(licen|defen|offen|practi)c(?=e)", "$1s"),
    (r"(?<=[a-z]{3})is(?=(e|ed|es|er|ing|ation|ations)\b)", "iz"),
    (r"(?<=fav|col|hon|behavi|lab)our", "or"),
)
#: Clauses that name the holder or author, who is left out. Applied to words
#: with one blank between them.
HOLDERS = (
    (r"provided by (?:[^ ]+ ){1,30}?as is\b", "provided by as is"),
    (r"as is and (?:[^ ]+ ){1,30}?disclaims? all\b", "as is and disclaims all"),
    (r"in no event shall (?:[^ ]+ ){1,30}?be liable\b", "in no event shall be liable"),
    (r"neither the names? of (?:[^ ]+ ){1,30}?nor the names of\b", "neither the name of nor the names of"),
)
#: What follows these words tells how to apply a licence, and is often left out.
LAST_WORDS = "end of terms and conditions"


def canonical_text(text: Column) -> Column:
    """Lower case without copyright lines, names of holders, punctuation, line
    breaks, "http://" or variants of spelling: words with one blank between
    them. Wrapping does not matter, as long as a copyright notice has its line
    to itself."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINES, ""), "https?://", "")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for pattern, wording in HOLDERS:
        text = F.regexp_replace(text, pattern, wording)
    return F.trim(F.regexp_replace(text, r"\ball rights reserved\b ?", ""))


def usual_forms(plain: Column, title: Column) -> Column:
    """The canonical texts under which a licence is kept, given its own and its
    title's: as it stands; without its title, or with another usual one ("The
    MIT License (MIT)"); and each without what follows its terms."""
    name = F.regexp_replace(title, " license$", "")
    titles = F.array(F.lit(""), name, F.concat(F.lit("the "), title), F.concat_ws(" ", title, name),
                     F.concat_ws(" ", F.lit("the"), title, name))
    body = F.trim(F.substring(plain, F.length(title) + 1, F.length(plain)))
    titled = F.when((title == "") | (body == ""), F.array(plain)).otherwise(
        F.concat(F.array(plain), F.transform(titles, lambda x: F.trim(F.concat_ws(" ", x, body)))))
    until = F.transform(titled, lambda x: F.trim(F.regexp_replace(x, f"{LAST_WORDS}.*$", "")))
    ended = F.transform(titled, lambda x: F.regexp_replace(x, f"({LAST_WORDS}).*$", "$1"))
    return F.array_distinct(F.concat(titled, until, ended))


def scan_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Match whole texts with known licences.

    ``documents`` has ``doc_id, text`` and ``licences`` ``licence_id, text``;
    other columns are ignored. Returns for every row of ``documents``:
    ``doc_id``; ``digest``, the SHA-256 of its canonical text; ``licence_id``
    of the licence with that digest in one of its usual forms, the first by
    name if several have it, or null. A null text has a null digest, and a text without a word, on
    either side, matches nothing.
    """
    title = F.regexp_extract("text", r"(?i)^\s*([^\n]*\blicen[cs]e)[ \t\r]*\n", 1)
    known = (licences.select("licence_id", canonical_text(F.col("text")).alias("own"), canonical_text(title).alias("title"))
             .select("licence_id", F.explode(usual_forms(F.col("own"), F.col("title"))).alias("plain")).where("plain <> ''")
             .groupBy(F.sha2("plain", 256).alias("digest")).agg(F.min("licence_id").alias("licence_id")))
    return (documents.select("doc_id", F.sha2(canonical_text(F.col("text")), 256).alias("digest"))
            .join(known, "digest", "left").select("doc_id", "digest", "licence_id"))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts that come with the library, named by SPDX identifier."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return spark.createDataFrame([(x.stem, x.read_text(encoding="utf-8")) for x in files],
                                 "licence_id string, text string")
