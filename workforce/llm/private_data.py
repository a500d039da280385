"""Personal data in texts: fixed patterns, and identifiers found by their context."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from workforce.llm.batches import slices
from workforce.llm.storage import written

#: Kinds of data, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: An address from its @ on; what stands before it is found from there.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits that fails from its start fails from within too.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word that may identify somebody: it has a digit or an @.
IDENTIFIER = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")

MENTIONS = "array<struct<kind: string, start: int, end: int, instance: string, near: string, far: string>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_private_data(documents: DataFrame, confidence: float = 0.8, least_seeds: int = 3,
                      rounds: int = 3) -> DataFrame:
    """Spans of personal data in every whole text.

    Fixed patterns give the certain spans: e-mail addresses, IP addresses,
    card numbers that pass the Luhn check and phone numbers. They seed a
    search for identifiers written in other ways. The one and the two words
    before a mention are its lexical patterns. A pattern's confidence in a
    kind is the mean score of the distinct identifiers that follow it, given
    that ``least_seeds`` of them, seeds or found by now, have a score for the
    kind; an identifier scores as its most confident pattern, and seeds score 1. After ``rounds`` exchanges over the
    graph of patterns and identifiers, every mention of an identifier that
    scores ``confidence`` is added under its kind.

    ``documents`` has ``doc_id, text``; other columns are ignored. Returns
    for each row, repeated ones too: ``doc_id``; ``base`` and ``found``,
    arrays of (kind, start, end) in code points, end exclusive, by kind and
    start. A null text counts as an empty one.
    """
    return _found(documents, confidence, least_seeds, rounds).drop("digest")


def _found(documents: DataFrame, confidence: float = 0.8, least_seeds: int = 3, rounds: int = 3) -> DataFrame:
    """The spans with the digest of each row's text."""
    mentions = written(documents.select("doc_id", "text", F.xxhash64("text").alias("digest"))
                       .mapInArrow(_mentions, f"doc_id long, digest long, mentions {MENTIONS}")
                       .withColumn("row", F.monotonically_increasing_id()))
    each = mentions.select("row", F.inline("mentions"))
    edges = written(
        each.select("instance", "kind", F.explode(F.array_distinct(F.array("near", "far"))).alias("pattern"))
        .where("pattern <> ''").groupBy("pattern", "instance").agg(F.max("kind").alias("kind")))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= least_seeds)
    seeds = edges.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = edges.join(seeds.select("instance").distinct(), "instance", "left_anti").drop("kind")
    scores = seeds
    for _ in range(rounds):
        trusted = (edges.drop("kind").join(scores, "instance").groupBy("pattern", "kind")
                   .agg(F.sum("score").alias("sum"), F.count("*").alias("scored"))
                   .where(F.col("scored") >= least_seeds).join(sizes, "pattern")
                   .select("pattern", "kind", (F.col("sum") / F.col("n")).alias("score"))
                   .where(F.col("score") >= confidence))
        scores = seeds.unionByName(unknown.join(trusted, "pattern").groupBy("instance", "kind")
                                   .agg(F.max("score").alias("score")))
    best = (scores.join(unknown.select("instance").distinct(), "instance", "left_semi").groupBy("instance")
            .agg(F.max(F.struct("score", "kind")).alias("best")).select("instance", F.col("best.kind").alias("kind")))
    found = (each.where("kind is null").drop("kind").join(best, "instance").groupBy("row")
             .agg(F.collect_list(F.struct("kind", "start", "end")).alias("found")))
    spans = "array<struct<kind: string, start: int, end: int>>"
    return (mentions.join(found, "row", "left")
            .select("doc_id", "digest",
                    F.transform(F.filter("mentions", lambda x: x["kind"].isNotNull()),
                                lambda x: F.struct(x["kind"], x["start"], x["end"])).cast(spans).alias("base"),
                    _listed(F.coalesce("found", F.array().cast(spans))).alias("found")))


def _listed(spans):
    """Sort an array of spans by kind as listed in KINDS, then by start."""
    return F.flatten(F.transform(F.array(*map(F.lit, KINDS)), lambda kind: F.array_sort(
        F.filter(spans, lambda x: x["kind"] == kind))))


def joined_spans(spans):
    """An array of spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def all_spans(base, found):
    """Certain and discovered spans together, by kind and start."""
    return _listed(F.concat(base, found))


def redact_documents(documents: DataFrame) -> DataFrame:
    """Replace every span of personal data by its kind in brackets.

    Takes and returns ``doc_id, text, lang, source, n_chars``. Spans are joined
    by doc_id and text, so rows without a doc_id or with a repeated one get
    their own."""
    spans = (_found(documents).select(F.col("doc_id").alias("found_id"), "digest", F.concat("base", "found").alias("spans"))
             .where("size(spans) > 0").dropDuplicates(["found_id", "digest"]))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("digest"))
    return (documents.select("doc_id", "text", "lang", "source", "n_chars")
            .join(spans, same, "left").drop("found_id", "digest")
            .mapInArrow(_redact, "doc_id long, text string, lang string, source string, n_chars long"))


def fixed_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind that don't overlap, those that fail their
    kind's check left out. Takes time in proportion to the text."""
    spans, end = [], 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            end = found.end()
            spans.append(Span("email", start, end))
    for kind, pattern, holds in (("ip", ADDRESS, _is_address), ("card", CARD, _is_card), ("phone", PHONE, _is_phone)):
        spans += [Span(kind, *x.span()) for x in pattern.finditer(text) if holds(x[0])]
    return spans


def _is_address(found: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(x) for x in found if x not in " -"] if len(found) < 40 else []
    doubled = [x * 2 - 9 * (x > 4) for x in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of fixed patterns, then other identifiers, which have no kind."""
    for batch in slices(batches, "text"):
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans = fixed_spans(text)
            taken = sorted((x.start, x.end) for x in spans)
            rows.append([_mention(text, *x) for x in spans]
                        + [_mention(text, None, *x) for x in _others(text, taken)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(rows, _MENTION_TYPE)],
                                         names=["doc_id", "digest", "mentions"])


_MENTION_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("instance", pa.string()), ("near", pa.string()), ("far", pa.string())]))


def _others(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Identifiers of six characters or more, without marks around them, that
    meet none of the spans taken."""
    at = 0
    for found in IDENTIFIER.finditer(text):
        bare = found[0].strip(".,;:!?()[]\"'")
        start = found.start() + found[0].find(bare)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if len(bare) >= 6 and not any(x < start + len(bare) and start < y for x, y in taken[at:at + 8]):
            yield start, start + len(bare)


def _mention(text: str, kind: str | None, start: int, end: int) -> tuple:
    before = text[max(0, start - 100):start].lower().split()[-2:]
    return kind, start, end, text[start:end].lower(), "".join(before[-1:]), " ".join(before)


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, lengths = batch.column("text").to_pylist(), batch.column("n_chars").to_pylist()
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                texts[i] = redacted(texts[i], [Span(**x) for x in spans])
                lengths[i] = len(texts[i])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("lang"), batch.column("source"),
             pa.array(lengths, pa.int64())], names=["doc_id", "text", "lang", "source", "n_chars"])


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or group of spans that overlap, replaced by
    the kind of the first in brackets."""
    pieces, end = [], 0
    for span in sorted(spans, key=lambda x: (x.start, -x.end)):
        if span.start >= end:
            pieces += [text[end:span.start], f"[{span.kind}]"]
        end = max(end, span.end)
    return "".join([*pieces, text[end:]])
