"""Toxicity categories predicted by a chain of linear classifiers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from workforce.llm.batches import Words, slices, split_words
from workforce.llm.storage import written

#: Marks cut from both ends of a word.
MARKS = ".,;:!?\"'()[]*_-"


class Link(NamedTuple):
    """One classifier: its log-odds are ``bias``, plus the weight of every
    vocabulary word that a text holds, plus the weighted earlier probabilities."""

    category: str
    bias: float
    words: np.ndarray
    earlier: np.ndarray


class Chain(NamedTuple):
    vocabulary: tuple[str, ...]
    links: tuple[Link, ...]


def train_chain(documents: DataFrame, labels: DataFrame, categories: Sequence[str], *, most_rows: int = 20_000,
                vocabulary_size: int = 2_000, folds: int = 3) -> Chain:
    """Fit one linear classifier per category, in that order.

    ``documents`` has ``doc_id, text``, ``labels`` a doc_id and a 0/1 column
    for each category; labels with a null among them are left out. Each link
    also sees the probabilities of the categories before it. In training
    those come from models that did not see the row (``folds`` parts by
    doc_id), as a model's probabilities for its own rows are too good.

    Fits on ``most_rows`` labelled documents at most, those with the least
    hash of their doc_id, and on up to ``vocabulary_size`` words whose presence
    clearly differs between the two sides of a category. Without such words
    every probability is 0.
    """
    marks = [f"is_{x}" for x in categories]
    chosen = (labels.select("doc_id", *[F.col(x).cast("double").alias(f"is_{x}") for x in categories]).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = written(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # most_rows at most
        .mapInArrow(_with_words, f"doc_id long, {''.join(f'{x} double, ' for x in marks)}words array<string>")
        .withColumn("fold", F.expr(f"pmod(xxhash64(doc_id, 3), {folds})")))
    vocabulary = _telling_words(rows, marks, vocabulary_size)
    if not vocabulary:
        return Chain((), tuple(Link(x, -np.inf, np.zeros(0), np.zeros(i)) for i, x in enumerate(categories)))
    rows = rows.select("fold", *marks, F.array().cast("array<double>").alias("earlier"), "words").mapInArrow(
        lambda batches: _numbered(batches, vocabulary),
        f"fold long, {''.join(f'{x} double, ' for x in marks)}earlier array<double>, held array<int>")
    links = []
    for i, category in enumerate(categories):
        rows = written(rows)
        # One model for the chain, on all rows, and for later links one without each fold.
        left_out = F.sequence(F.lit(-1), F.lit(folds - 1 if i + 1 < len(categories) else -1))
        fitted = (rows.select(F.col(f"is_{category}").alias("label"), "held", "earlier", "fold", F.explode(left_out).alias("without"))
                  .where("fold <> without").groupBy("without")
                  .applyInArrow(lambda table: _fit(table, len(vocabulary)), "without int, bias double, weights array<double>"))
        models = {x.without: (x.bias, np.array(x.weights)) for x in fitted.collect()}  # a row for each fold
        bias, weights = models[-1]
        links.append(Link(category, bias, weights[:len(vocabulary)], weights[len(vocabulary):]))
        rows = rows.mapInArrow(lambda batches: _with_unseen(batches, models), rows.schema)
    return Chain(tuple(vocabulary), tuple(links))


def _numbered(batches: Iterator[pa.RecordBatch], vocabulary: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Replace the words of each row by the numbers of those in the vocabulary."""
    for batch in batches:
        lists = batch.column("words")
        numbers = pc.index_in(lists.flatten(), value_set=pa.array(vocabulary, pa.string()))
        before = np.concatenate([[0], np.cumsum(numbers.is_valid().to_numpy(zero_copy_only=False))])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        held = pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), numbers.drop_null())
        kept = [x for x in batch.schema.names if x != "words"]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), held], names=[*kept, "held"])


def _fit(table: pa.Table, words: int) -> pa.Table:
    """A logistic regression over the presence of words and the earlier
    probabilities, for the rows of one group."""
    held, earlier = table.column("held").combine_chunks(), table.column("earlier").combine_chunks()
    rows = np.repeat(np.arange(len(table)), pc.list_value_length(held).to_numpy())
    dense = earlier.flatten().to_numpy().reshape(len(table), -1)
    bias, weights = fit_logistic(rows, held.flatten().to_numpy(), words, dense, table.column("label").to_numpy())
    return pa.table({"without": table.column("without").slice(0, 1), "bias": [bias], "weights": [weights.tolist()]})


def fit_logistic(rows: np.ndarray, columns: np.ndarray, width: int, dense: np.ndarray, labels: np.ndarray,
                 penalty: float = 0.002, most_steps: int = 2_000) -> tuple[float, np.ndarray]:
    """Bias and weights with the least mean log loss plus ``penalty`` times the
    sum of absolute weights, each times its column's standard deviation.

    The first ``width`` columns are 1 at the places ``rows, columns`` and else
    0; those of ``dense`` follow. Accelerated proximal gradient steps on the
    standardised columns, until they hardly move. With labels of one kind only,
    the bias is infinite.
    """
    n, share = len(labels), labels.mean()
    if share in (0.0, 1.0):
        return math.inf if share else -math.inf, np.zeros(width + dense.shape[1])
    means = np.concatenate([np.bincount(columns, minlength=width) / n, dense.mean(axis=0)])
    spread = np.sqrt(np.concatenate([means[:width] * (1 - means[:width]), dense.var(axis=0)]))
    scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-12)

    def odds(weights: np.ndarray) -> np.ndarray:
        own = weights * scale
        return np.bincount(rows, own[columns], minlength=n) + dense @ own[width:] - means @ own

    def slopes(errors: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.bincount(columns, errors[rows], minlength=width), errors @ dense])
        return scale * (sums - errors.sum() * means) / n

    steepest = np.random.default_rng(7).normal(size=len(scale))
    for _ in range(30):
        steepest /= max(np.linalg.norm(steepest), 1e-300)
        steepest = slopes(odds(steepest))
    step = 1 / (0.25 * max(1.0, 1.1 * np.linalg.norm(steepest)))
    weights = ahead = np.zeros(len(scale))
    bias = ahead_bias = math.log(share / (1 - share))
    pace = 1.0
    for _ in range(most_steps):
        errors = 1 / (1 + np.exp(-np.clip(odds(ahead) + ahead_bias, -700, 700))) - labels
        moved = ahead - step * slopes(errors)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        moved_bias = ahead_bias - step * errors.mean()
        change = max(np.abs(moved - weights).max(), abs(moved_bias - bias))
        if (ahead - moved) @ (moved - weights) > 0:  # overshot: start anew from here
            pace = 1.0
        later = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        momentum, pace = (pace - 1) / later, later
        ahead, ahead_bias = moved + momentum * (moved - weights), moved_bias + momentum * (moved_bias - bias)
        weights, bias = moved, moved_bias
        if change < 1e-4:
            break
    own = weights * scale
    return float(bias - means @ own), own


def _with_unseen(batches: Iterator[pa.RecordBatch], models: dict[int, tuple[float, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Add to each row's earlier probabilities that of the model fitted without
    its fold."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            bias, weights = models.get(row["fold"], models[-1])
            own = np.concatenate([weights[row["held"]], weights[len(weights) - len(row["earlier"]):] * row["earlier"]])
            row["earlier"] = [*row["earlier"], float(1 / (1 + np.exp(-np.clip(bias + own.sum(), -700, 700))))]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def score_documents(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability ``p_<category>`` of every category, for
    each row of ``documents`` (``doc_id, text``; others are ignored), over its
    whole text. A null text counts as an empty one."""
    names = [f"p_{x.category}" for x in chain.links]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = chain_probabilities(batch.column("text"), chain)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", *names])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long" + "".join(f", {x} double" for x in names))


def drop_toxic(documents: DataFrame, chain: Chain, category: str, least: float = 0.5) -> DataFrame:
    """The documents whose probability of the category is under ``least``.

    Takes and returns ``doc_id, text, lang, source, n_chars``."""
    at = [x.category for x in chain.links].index(category)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(chain_probabilities(batch.column("text"), chain)[at] < least))

    return (documents.select("doc_id", "text", "lang", "source", "n_chars")
            .mapInArrow(keep, "doc_id long, text string, lang string, source string, n_chars long"))


def chain_probabilities(texts: pa.Array, chain: Chain) -> list[np.ndarray]:
    """For each link of the chain, its probability for each text."""
    words, size = split_words(texts), len(chain.vocabulary)
    known = pc.index_in(_plain(words.vocabulary), value_set=pa.array(chain.vocabulary, pa.string()))
    at = pc.fill_null(known, -1).to_numpy(zero_copy_only=False)[words.codes]
    owners = np.repeat(np.arange(len(texts)), np.diff(words.starts))[at >= 0]
    held = np.unique(owners * max(1, size) + at[at >= 0])
    owners, held = held // max(1, size), held % max(1, size)
    found: list[np.ndarray] = []
    for link in chain.links:
        odds = link.bias + np.bincount(owners, link.words[held], minlength=len(texts))
        odds += sum((w * p for w, p in zip(link.earlier, found)), np.zeros(len(texts)))
        found.append(1 / (1 + np.exp(-np.clip(odds, -700, 700))))
    return found


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), characters=MARKS)


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its distinct words."""
    for batch in slices(batches, "text"):
        words: Words = split_words(batch.column("text"))
        plain = np.asarray(_plain(words.vocabulary).to_pylist(), dtype=object)
        kept = [x for x in batch.schema.names if x != "text"]
        lists = [sorted(set(plain[np.unique(x)]) - {""}) for x in np.split(words.codes, words.starts[1:-1])]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in kept), pa.array(lists, pa.list_(pa.string()))],
                                         names=[*kept, "words"])


def _telling_words(rows: DataFrame, marks: list[str], most: int) -> list[str]:
    """The words whose share of documents differs most between the two sides
    of any mark, by five standard deviations or more."""
    total = rows.agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in marks]).first()
    if not total.n:
        return []

    def deviations(mark: str) -> Column:
        here, there = max(1.0, total[mark]), max(1.0, total.n - total[mark])
        share = F.col("n") / total.n
        spread = F.sqrt(share * (1 - share) * (1 / here + 1 / there) + 1e-12)
        return F.abs(F.col(mark) / here - (F.col("n") - F.col(mark)) / there) / spread

    found = (rows.select(F.explode("words").alias("word"), *marks).groupBy("word")
             .agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in marks]).where("n >= 5")
             .select("word", F.greatest(F.lit(0.0), *map(deviations, marks)).alias("apart"))
             .where("apart >= 5").orderBy(F.desc("apart"), "word").limit(most))
    return [x.word for x in found.collect()]
