"""Quality rules for documents, with lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from workforce.llm.batches import Words, shingle_sets, slices, split_words
from workforce.llm.components import connected_components
from workforce.llm.near_duplicates import COORDINATES, minhash
from workforce.llm.storage import written

#: Words that a document needs at least.
LEAST_WORDS = 50
#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
#: Copies are told by the marks of their 5-word shingles, of which at least so
#: many in a hundred agree; texts are compared that share a band of marks.
SHINGLE_WORDS, AGREEING, BANDS, BAND_MARKS = 5, 80, 10, 6
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(documents: DataFrame, most_documents: int = 100, least_left: float = 0.3) -> DataFrame:
    """Measure every text and reject the poor and the mostly boilerplate ones.

    ``documents`` has ``doc_id, text, source`` (the host); other columns are
    ignored. Returns one row for each of its rows, repeated ones too:
    ``doc_id``; ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in 3-word windows found twice or more;
    ``base_failed`` (under 50 words, or over half of them in such windows);
    ``removed_lines``, the numbers, from 0, of its lines that are boilerplate;
    ``kept``. A null text counts as an empty one, a null source as a host of
    its own.

    A line, compared without regard to case and spacing, is boilerplate if
    more than ``most_documents`` different documents of the host hold it. A
    group of near-duplicates counts once, so that a text isn't lost for having
    been copied. A document left with under ``least_left`` of its words is
    rejected.
    """
    return _judged(documents, most_documents, least_left).drop("host", "digest")


def _judged(documents: DataFrame, most_documents: int = 100, least_left: float = 0.3) -> DataFrame:
    """The verdicts with each row's host and the digest of its text."""
    measured = written(
        documents.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source"),
                         F.xxhash64("text").alias("digest"))
        .mapInArrow(_measure, "doc_id long, source string, digest long, " + "".join(f"{x} long, " for x in MEASURES)
                    + "lines array<struct<number: int, line: long, words: int>>, marks array<tinyint>, bands array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    lines = measured.select("row", "source", "digest", F.inline("lines"))
    frequent = _shared_lines(measured, lines, most_documents)
    removed = (lines.join(frequent, ["source", "line"]).groupBy("row")
               .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_set("number")).alias("removed_lines")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (measured.join(removed, "row", "left")
            .select("doc_id", F.col("source").alias("host"), "digest", *MEASURES, failed.alias("base_failed"),
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
                    (~failed & (left >= least_left * F.col("n_words"))).alias("kept")))


def _shared_lines(measured: DataFrame, lines: DataFrame, most_documents: int) -> DataFrame:
    """The ``source, line`` that more than ``most_documents`` different
    documents hold. Only lines in as many different texts can be among them,
    so only texts with such lines are searched for copies."""
    common = written(lines.select("source", "line", "digest").distinct().groupBy("source", "line")
                     .agg(F.count("*").alias("n")).where(F.col("n") > most_documents).select("source", "line"))
    held = written(lines.join(common, ["source", "line"]).select("source", "line", "digest").distinct())
    compared = written(measured.select("digest", "marks", "bands").join(held.select("digest").distinct(), "digest", "left_semi")
                       .dropDuplicates(["digest"]))
    groups = connected_components(_copies(compared)).select(F.col("node").alias("digest"), "component")
    return (held.join(groups, "digest", "left").groupBy("source", "line")
            .agg(F.count_distinct(F.coalesce("component", "digest")).alias("n")).where(F.col("n") > most_documents)
            .select("source", "line"))


def _copies(texts: DataFrame) -> DataFrame:
    """Links between near-duplicates, told by their marks alone. All texts with
    a band in common are compared with one of them, not with each other."""
    posted = texts.select("digest", F.explode("bands").alias("band"))
    firsts = posted.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = posted.join(firsts, "band").where("digest <> first").select("digest", "first").distinct()
    equal = F.filter(F.zip_with("marks", "other", lambda x, y: x == y), lambda same: same)
    return (pairs.join(texts.select("digest", "marks"), "digest")
            .join(texts.select(F.col("digest").alias("first"), F.col("marks").alias("other")), "first")
            .where(100 * F.size(equal) >= AGREEING * F.size("marks"))
            .select(F.col("digest").alias("a"), F.col("first").alias("b")))


def clean_documents(documents: DataFrame, **limits: float) -> DataFrame:
    """The documents that the rules keep, without their boilerplate lines.

    Takes and returns ``doc_id, text, lang, source, n_chars``. Verdicts are
    joined by doc_id, host and text, on which alone they depend, so rows
    without a doc_id or with a repeated one get their own."""
    verdicts = (_judged(documents, **limits).where("kept")
                .select(F.col("doc_id").alias("judged_id"), "host", "digest", "removed_lines").distinct())
    same = (F.col("doc_id").eqNullSafe(F.col("judged_id")) & (F.coalesce("source", F.lit("")) == F.col("host"))
            & (F.xxhash64("text") == F.col("digest")))
    text = F.when(F.size("removed_lines") == 0, F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n", -1), lambda line, number: ~F.array_contains("removed_lines", number)), "\n"))
    return (documents.select("doc_id", "text", "lang", "source", "n_chars").join(verdicts, same)
            .withColumn("text", text)
            .select("doc_id", "text", "lang", "source",
                    F.when(F.size("removed_lines") == 0, F.col("n_chars"))
                    .otherwise(F.length("text").cast("long")).alias("n_chars")))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        texts = pc.fill_null(batch.column("text"), "")
        words = split_words(texts)
        repeated = _repeated_words(words)
        duplicates, lines = _lines(texts)
        columns = [batch.column("doc_id"), batch.column("source"), batch.column("digest"), np.diff(words.starts),
                   *_characters(texts), duplicates, repeated, lines, *_marks(texts)]
        yield pa.RecordBatch.from_arrays(
            [x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns],
            names=["doc_id", "source", "digest", *MEASURES, "lines", "marks", "bands"])


def _marks(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Per text, one byte of each least hash of its shingles, which agree
    between two texts as often as they are similar; and hashes of some bands of
    them. A text without words has neither."""
    least = [np.concatenate([minhash(x), minhash(x * np.uint64(0x9E3779B97F4A7C15))]).view(np.uint64)
             for x in shingle_sets(texts, SHINGLE_WORDS) if len(x)]
    values = np.array(least, dtype=np.uint64).reshape(-1, 2 * COORDINATES)
    bands = np.zeros((len(least), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for step in range(BAND_MARKS):
        bands = (bands ^ (values[:, step:BANDS * BAND_MARKS:BAND_MARKS] & np.uint64(0xFFFFFFFF))) * np.uint64(0xFF51AFD7ED558CCD)
        bands ^= bands >> np.uint64(32)
    real = np.diff(split_words(texts).starts) > 0
    return tuple(pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(real * x.shape[1])]), pa.int32()), pa.array(x.ravel()))
        for x in (values.astype(np.uint8).view(np.int8), bands.view(np.int64)))


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the code points outside white space, and the symbols."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    starts_word_char, symbol = np.ones(256, dtype=np.int8), np.zeros(256, dtype=np.int8)
    starts_word_char[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = 0  # white space; later bytes of a code point
    symbol[list(SYMBOLS)] = 1
    return tuple(np.diff(np.concatenate([[0], np.cumsum(x[data], dtype=np.int64)])[offsets - offsets[0]])
                 for x in (starts_word_char, symbol))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words in 3-word windows found twice or more."""
    starts, codes, vocabulary = words
    n = len(starts) - 1
    texts = np.repeat(np.arange(n), np.diff(starts))
    first = np.flatnonzero(texts[:-2] == texts[2:]) if len(codes) > 2 else np.empty(0, dtype=np.int64)
    if not len(first):
        return np.zeros(n, dtype=np.int64)
    pairs, _ = pd.factorize(codes[first] * len(vocabulary) + codes[first + 1])
    triples, _ = pd.factorize(pairs * len(vocabulary) + codes[first + 2])
    own, _ = pd.factorize(triples * n + texts[first])
    twice = first[np.bincount(own)[own] > 1]
    covered = np.zeros(len(codes), dtype=bool)
    for step in range(3):
        covered[twice + step] = True
    return np.bincount(texts[covered], minlength=n)


def _lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Per text, its lines with a word that equal an earlier one, and the
    number, hash and word count of every line with a word."""
    lists = pc.split_pattern(texts, "\n")
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    words = np.diff(split_words(distinct).starts)[codes]
    plain = pc.binary_join(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(distinct))), " ")
    hashed = pd.util.hash_array(np.asarray(plain.to_pylist(), dtype=object), categorize=False).view(np.int64)
    real = np.flatnonzero(words)
    owners = np.repeat(np.arange(len(texts)), np.diff(offsets))[real]
    counts = np.bincount(owners, minlength=len(texts))
    once = np.unique(owners * max(1, len(distinct)) + codes[real]) // max(1, len(distinct))
    lines = pa.StructArray.from_arrays(
        [pa.array(real - offsets[:-1][owners], pa.int32()), pa.array(hashed[codes[real]]),
         pa.array(words[real], pa.int32())], names=["number", "line", "words"])
    return (counts - np.bincount(once, minlength=len(texts)),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), lines))
