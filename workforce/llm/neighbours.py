"""Approximate nearest neighbours over balanced posting lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from workforce.llm.storage import written

#: Vectors that the centroids are fitted on, at most, and so many lists as these
#: can tell apart. Beyond that, lists grow with the table and are dealt over tasks.
SAMPLE, MOST_LISTS = 20_000, 4_096
#: Of the sample, vectors whose neighbours show how many lists a search needs,
#: and the share of these neighbours that it has to find.
TRIALS, GOAL = 256, 0.98
#: Vectors of a list that one task compares with its queries.
BLOCK = 8_192


class Graph(NamedTuple):
    """Centroids of the posting lists, each linked to its nearest ones."""

    centroids: np.ndarray
    links: np.ndarray


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, *, list_size: int = 256,
                 copies: int = 4, copy_ratio: float = 1.1, lists: int = 24) -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance.

    Both tables have ``vec_id, embedding``; other columns are ignored.
    Returns ``query_id, rank, vec_id, score`` (the distance in double
    precision), nearest first and ties by vec_id. A query's own vec_id is not
    among its results; all others are returned if fewer than ``k`` exist.
    Vectors that are null or zero, hold a null or non-finite component, or
    differ in length from most take no part, on either side.

    Equal vectors are one point with their k + 1 least ids, which is all a
    result can need, so any number of copies costs nothing later. Centroids,
    about one for ``list_size`` points, are fitted on a bounded sample and
    searched as a graph. A point is posted under its nearest centroid and up
    to ``copies`` in all whose distance is within ``copy_ratio`` of the
    nearest. A query reads the best lists that its search of the graph meets:
    at least ``lists``, and as many as vectors of the sample need to find their
    own neighbours, since that depends on how the vectors lie. Long lists are
    dealt over several tasks.
    """
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    sound = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>"))
             .where(whole & F.exists("embedding", lambda x: x != 0)))
    width = sound.agg(F.mode(F.size("embedding"))).first()[0] or 0
    equals = Window.partitionBy("embedding").orderBy("vec_id")
    points = written(sound.where(F.size("embedding") == width).withColumn("nth", F.row_number().over(equals))
                     .where(F.col("nth") <= k + 1).groupBy("embedding")
                     .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("point", F.col("ids")[0]))
    asked = (queries.select(F.col("vec_id").cast("long").alias("query_id"),
                            F.col("embedding").cast("array<float>").alias("embedding"))
             .where(whole & F.exists("embedding", lambda x: x != 0) & (F.size("embedding") == width)))
    asked = written(asked.join(asked.groupBy("embedding").agg(F.min("query_id").alias("point")), "embedding"))
    graph, sample, count = fit_graph(points, list_size)
    width = lists_needed(graph, sample, math.ceil(k * len(sample) / max(count, 1)), lists, copies, copy_ratio)
    posted = written(_listed(points, graph, copies, copy_ratio))
    sought = _listed(asked.where("query_id = point"), graph, width, math.inf)
    sizes = posted.groupBy("list").count().collect()  # a row for each centroid
    parts = vectors.sparkSession.createDataFrame([(x[0], math.ceil(x[1] / BLOCK)) for x in sizes], "list long, parts long")
    posted = posted.join(F.broadcast(parts), "list").select(
        "list", "point", "embedding", F.expr("pmod(xxhash64(point), parts)").alias("part"))
    sought = (sought.join(F.broadcast(parts), "list")
              .select("list", "point", "embedding", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part")))
    near = (posted.groupBy("list", "part").cogroup(sought.groupBy("list", "part"))
            .applyInArrow(lambda here, there: _nearest(here, there, k + 1), "query long, point long, score double"))
    best = (near.distinct().withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy("score", "point")))
            .where(F.col("nth") <= k + 1).join(points.select("point", "ids"), "point")
            .select("query", F.explode("ids").alias("vec_id"), "score").groupBy("query")
            .agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k + 1).alias("found")))
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return (asked.select("query_id", F.col("point").alias("query")).join(best, "query")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def fit_graph(points: DataFrame, list_size: int) -> tuple[Graph, np.ndarray, int]:
    """Balanced centroids of a sample, those points with the least hash of
    their id, and for each centroid its 12 nearest others. Also returns the
    sample and the number of points."""
    count = points.count()
    sample = points.select("point", "embedding").orderBy(F.xxhash64("point"), "point").limit(SAMPLE).toArrow()
    data = _matrix(sample.column("embedding").combine_chunks(), len(sample))
    centroids = balanced_centroids(data, min(MOST_LISTS, len(data), math.ceil(count / list_size)))
    order = np.argsort(_squares(centroids, centroids), axis=1)
    return Graph(centroids, order[:, :13]), data, count


def lists_needed(graph: Graph, sample: np.ndarray, near: int, least: int, copies: int, copy_ratio: float) -> int:
    """How many lists a search must read to find :data:`GOAL` of the ``near``
    nearest others of vectors of the sample; ``least`` at least."""
    count, trials = len(graph.centroids), sample[:TRIALS].astype(np.float64)
    near = min(near, len(sample) - 1)
    if least >= count or near < 1:
        return least
    away = _squares(trials, sample.astype(np.float64))
    away[np.arange(len(trials)), np.arange(len(trials))] = np.inf
    others = sample[np.argpartition(away, near - 1, axis=1)[:, :near]].reshape(len(trials) * near, -1)
    holding, distance = _searched(graph, others, copies)
    posted = np.zeros((len(others), count), dtype=bool)
    rows, columns = np.nonzero(_within(distance, copy_ratio))
    posted[rows, holding[rows, columns]] = True
    posted = posted.reshape(len(trials), near, count)
    width = least
    while width < count:
        found = _searched(graph, trials, width)[0]
        if np.take_along_axis(posted, found[:, None], axis=2).any(axis=2).mean() >= GOAL:
            break
        width = min(count, math.ceil(width * 1.25))
    return width


def balanced_centroids(data: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Means of clusters of similar size: after each round the smallest ones
    move into those over twice the mean size."""
    numbers = np.random.default_rng(7)
    centroids = data[numbers.permutation(len(data))[:count]].astype(np.float64)
    for turn in range(rounds if count else 0):
        own = np.concatenate([_squares(x, centroids).argmin(axis=1)
                              for x in np.array_split(data, math.ceil(len(data) / 2_048))])
        sizes = np.bincount(own, minlength=count)
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(data[order].astype(np.float64), (np.cumsum(sizes) - sizes)[filled])
        centroids[filled] = sums / sizes[filled, None]
        if turn < rounds - 2:
            large = np.flatnonzero(sizes > 2 * len(data) / count)
            small = np.argsort(sizes)[:min(len(large), count // 2)]
            for into, moved in zip(large[np.argsort(-sizes[large])], small):
                centroids[moved] = data[numbers.choice(np.flatnonzero(own == into))]
    return centroids


def nearest_centroids(graph: Graph, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Search the graph for every vector at once: from some entries, follow
    the links of the best ``width`` centroids until none gets better. Returns
    centroids and squared distances, nearest first."""
    count = len(graph.centroids)
    width = min(width, count)
    entries = np.arange(0, count, max(1, count // (width + math.isqrt(count))))
    beam = np.broadcast_to(entries, (len(vectors), len(entries)))
    best = np.empty((len(vectors), 0), dtype=np.int64)
    while True:
        reached = np.sort(np.concatenate([best, beam], axis=1), axis=1)
        away = ((graph.centroids[reached] - vectors[:, None]) ** 2).sum(axis=2)
        away[:, 1:][reached[:, 1:] == reached[:, :-1]] = np.inf
        order = np.argsort(away, axis=1, kind="stable")[:, :width]
        found = np.take_along_axis(reached, order, axis=1)
        if best.shape == found.shape and (best == found).all():
            return found, np.take_along_axis(away, order, axis=1)
        best, beam = found, graph.links[found].reshape(len(vectors), -1)


def _searched(graph: Graph, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The same, a few vectors at a time: a step of the search looks at about
    13 centroids for each that it keeps."""
    at_once = max(1, 1_024 // width)
    parts = [nearest_centroids(graph, vectors[x:x + at_once], width) for x in range(0, len(vectors), at_once)]
    return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])


def _within(squares: np.ndarray, ratio: float) -> np.ndarray:
    """Which distances are within the ratio of the first, the nearest."""
    near = squares <= ratio * ratio * squares[:, :1] if ratio < math.inf else squares < math.inf
    near[:, 0] = True
    return near & (squares < math.inf)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def _matrix(embeddings: pa.Array, rows: int) -> np.ndarray:
    return embeddings.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1 if rows else 0)


def _listed(points: DataFrame, graph: Graph, most: int, ratio: float) -> DataFrame:
    """Each point under the nearest lists, ``most`` at most, whose centroids
    are within the ratio."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_024):
                part = batch.slice(start, 1_024)
                found, away = _searched(graph, _matrix(part.column("embedding"), len(part)), most)
                rows, columns = np.nonzero(_within(away, ratio))
                for first in range(0, len(rows), 1 << 14):
                    some = slice(first, first + (1 << 14))
                    taken = part.take(pa.array(rows[some]))
                    yield pa.RecordBatch.from_arrays([pa.array(found[rows[some], columns[some]]), *taken.columns],
                                                     names=["list", "point", "embedding"])

    return points.select("point", "embedding").mapInArrow(assign, "list long, point long, embedding array<float>")


def _nearest(here: pa.Table, there: pa.Table, k: int) -> pa.Table:
    """The ``k`` points here nearest to each query there. A fast estimate
    picks them with a margin; their distances are then taken exactly."""
    queries, ids = there.column("point").to_numpy(), here.column("point").to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(ids) and len(queries):
        points = _matrix(here.column("embedding").combine_chunks(), len(ids)).astype(np.float64)
        sought = _matrix(there.column("embedding").combine_chunks(), len(queries)).astype(np.float64)
        for start in range(0, len(queries), 256):
            part = sought[start:start + 256]
            rough = _squares(part, points)
            limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            margin = 1e-9 * ((part * part).sum(axis=1) + (points * points).sum(axis=1).max())
            rows, columns = np.nonzero(rough <= (limit + margin)[:, None])
            exact = np.sqrt(((part[rows] - points[columns]) ** 2).sum(axis=1))
            found.append((queries[start + rows], ids[columns], exact))
    return pa.table(dict(zip(("query", "point", "score"), map(np.concatenate, zip(*found)))))
