"""Spelling variants of the words of a corpus, found over a trie held in tables."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from workforce.llm.storage import written

#: Letters of the words compared: Latin ones, with the accented ones of Western Europe.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters that an edge of the trie looks ahead behind its own.
AHEAD = 2
#: Words of more letters aren't put into the trie, whose prefixes would take
#: the square of their length.
LONGEST = 64


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in the whole ``text`` of
    ``documents``, with A-Z taken as a-z. A null text has none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))).alias("run"))
    plain = F.octet_length("run") == F.length("run")  # then lower() changes A-Z alone, and is the faster way
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)).alias("word"))


def group_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Find for each word the more frequent spelling that it may stand for.

    ``words`` has a row with its ``word`` for every occurrence; other columns
    are ignored, as are null words and those of too few letters or occurrences.
    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. Returns for each distinct word: ``word``; ``form``, its
    near word with the most occurrences (of equal ones the first by code
    points), if it has twice as many as the word itself, else null; ``root``,
    the last word reached from form to form; ``n``, its occurrences; ``n_near``,
    the number of near words; ``form_n``, the occurrences of the form.
    """
    counted = written(words.groupBy("word").agg(F.count("*").alias("n"))
                      .where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    links = near_words(counted.select("word"))
    both = links.unionByName(links.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()
    best = (_joined(both, counted.select(F.col("word").alias("near"), "n"), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")))
    formed = _joined(counted, best, "word", "left").withColumn(
        "form", F.when(-F.col("best.less") >= 2 * F.col("n"), F.struct(F.col("best.near").alias("word"), (-F.col("best.less")).alias("n"))))
    found = written(formed.select("word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.col("form.n").alias("form_n")))
    return (_joined(found, _roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` of distinct words that differ by one letter; each
    pair in one direction or both, perhaps repeated.

    A state is a word, how many of its letters are read, the node of the trie
    that they lead to, and whether the one edit is spent. States meet the edges
    of their node in a join and move on, a few letters a round, until the word
    ends where another one does. One half of a word always stays as it is, so
    states start behind it, where nodes have few edges: in a trie of the words
    for edits in the second half, and in one of the reversed words for the first.
    """
    short = words.where(F.length("word") <= LONGEST)
    read = short.select(F.explode(F.array(
        F.struct(F.lit(False).alias("reversed"), F.col("word").alias("word")),
        F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("word")))).alias("x")).select("x.*")
    size, at = F.length("word"), F.col("at")
    edges = written(read.select("*", F.explode(F.sequence(F.expr("(length(word) - 2) div 2"), size - 1)).alias("at"))
                    .select(_way("word", at, at + 1).alias("way"), _letters("word", at, 1).alias("letter")).distinct())
    half = F.expr("(length(word) - 1) div 2")
    unspent = read.select("*", F.explode(F.sequence(F.when(F.col("reversed"), size - half).otherwise(half), size)).alias("at"))
    # Replace a letter by a later one, or insert one before a different letter:
    # all other edits are these, seen from the other word or another place.
    own, replaces = _letters("word", at, 1), F.col("on") > at
    starts = (unspent.select("*", F.explode(F.array(at, at + 1)).alias("on")).where(F.col("on") <= size)
              .select("*", _way("word", at, F.col("on")).alias("way")))
    states = (_joined(starts, edges, "way")
              .where(F.when(replaces, F.col("letter") > own).otherwise(F.col("letter") != own))
              .select("reversed", "word", (at + 1 + AHEAD).alias("at"), F.concat(
                  _letters("word", F.lit(0), at), "letter", _letters("word", F.col("on"), size)).alias("near")))
    over = at >= F.length("near")
    known = short.select(F.col("word").alias("near"))
    found = []
    for _ in range(LONGEST // AHEAD):
        states = written(states)
        found.append(_joined(states.where(over).select(_as_read("word"), _as_read("near")), known, "near", "left_semi"))
        if states.where(~over).isEmpty():
            break
        states = states.where(~over).select("*", _way("near", at, at + 1).alias("way"), _letters("near", at, 1).alias("letter"))
        states = (_joined(states, edges, ["way", "letter"], "left_semi")
                  .select("reversed", "word", (at + 1 + AHEAD).alias("at"), "near"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.unionByName(_near_long_words(words.where(F.length("word") >= LONGEST)))


def _joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """A join that sorts both sides. Their files are far smaller than the rows
    made from them, so Spark would take large ones for small enough to gather
    on the driver and send to all executors."""
    return left.join(right.hint("merge"), on, how)


def _letters(word: str, start: Column, count: Column | int) -> Column:
    """So many letters from a place counted from 0, as far as there are any."""
    return F.substring(word, start + 1, F.lit(count) if isinstance(count, int) else count)


def _way(word: str, at: Column, on: Column) -> Column:
    """Names the edges at the node that the first ``at`` letters lead to whose
    letter is followed by those of the word from ``on``."""
    return F.xxhash64("reversed", _letters(word, F.lit(0), at), _letters(word, on, AHEAD))


def _as_read(name: str) -> Column:
    return F.when(F.col("reversed"), F.reverse(name)).otherwise(F.col(name)).alias(name)


def _near_long_words(words: DataFrame) -> DataFrame:
    """The same for very long words, by what is left of them without one letter."""
    cuts = written(words.mapInArrow(_cuts, "word string, at int, rest long"))
    whole, cut = cuts.where("at < 0").drop("at"), cuts.where("at >= 0")
    other = cut.withColumnRenamed("word", "near")

    def without(name: str) -> Column:
        return F.concat(F.substring(name, F.lit(1), F.col("at")), F.substring(name, F.col("at") + 2, F.length(name)))

    replaced = _joined(cut, other, ["rest", "at"]).where("word < near").where(without("word") == without("near"))
    removed = _joined(cut, whole.withColumnRenamed("word", "near"), "rest").where(without("word") == F.col("near"))
    return replaced.select("word", "near").unionByName(removed.select("word", "near"))


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each word (at -1), and of the word without each of its letters."""
    factor = 0x9E3779B97F4A7C15
    back = np.uint64(pow(factor, -1, 1 << 64))
    for batch in batches:
        for word in batch.column("word").to_pylist():
            letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
            powers = np.cumprod(np.full(len(letters), factor, dtype=np.uint64))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * letters * powers, dtype=np.uint64)])
            rest = np.concatenate([sums[-1:], sums[:-1] + (sums[-1] - sums[1:]) * back])
            for start in range(0, len(rest), 1 << 12):
                part = rest[start:start + (1 << 12)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([word] * len(part), pa.string()), pa.array(np.arange(len(part)) + start - 1, pa.int32()),
                     pa.array(part.view(np.int64))], names=["word", "at", "rest"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: follow the forms to the last. Each round doubles the
    steps taken; a form has twice its word's occurrences, so there are few."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("later"))
        moved = written(_joined(steps, further, "root", "left"))
        steps = moved.select("word", F.coalesce("later", "root").alias("root"))
        if moved.where("later is not null").isEmpty():
            return steps
