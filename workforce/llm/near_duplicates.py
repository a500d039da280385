"""Near-duplicate documents by an inverted join on MinHash coordinates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from workforce.llm.batches import shingle_sets, slices
from workforce.llm.components import connected_components
from workforce.llm.storage import written

#: MinHash coordinates of a document.
COORDINATES = 32
#: Shingles of one block of documents that a task compares with another.
BLOCK_SHINGLES = 400_000


def group_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more, and group what is linked.

    Returns for every row of ``documents`` (``doc_id, text``; other columns
    are ignored): ``doc_id``, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (whether that is its own). Null and blank texts have no shingles and are
    linked with nothing; rows without a doc_id have no component and are
    kept. A repeated row repeats its result.

    Documents with equal sets are one node. Nodes are posted under each of
    their MinHash coordinate-value pairs. Linked nodes agree in at least
    ``t`` coordinates but for a chance below 1e-5, so a node drops its t - 1
    most frequent pairs, and without t shared pairs leaves the join: common
    passages never form long lists. Nodes that meet in a list have their
    agreeing coordinates counted, and pairs with t or more are confirmed on
    the full sets. Long lists are cut into blocks that tasks compare two by
    two, each returning a spanning forest instead of all pairs.
    """
    agreeing = _least_agreeing(percent / 100)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(texts.mapInArrow(
        lambda batches: _sketch(batches, width),
        "doc_id long, n_shingles long, set_low long, set_high long, pairs array<long>"))
    nodes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_low", "set_high")
             .agg(F.min(F.struct("doc_id", "n_shingles", "pairs")).alias("node"))
             .select("set_low", "set_high", "node.*"))
    blocks = _blocks(_prefixes(nodes, agreeing))
    links = (blocks.join(texts, "doc_id")
             .groupBy("pair", "low", "high")
             .applyInArrow(lambda table: _links(table, width, percent, agreeing), "a long, b long"))
    components = connected_components(links)
    found = (nodes.select("set_low", "set_high", F.col("doc_id").alias("node"))
             .join(components, "node", "left")
             .select("set_low", "set_high", F.coalesce("component", "node").alias("smallest")))
    return (sketches.drop("pairs").join(found, ["set_low", "set_high"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept")))


def _least_agreeing(similarity: float) -> int:
    """Coordinates in which two documents of that similarity agree, less five
    standard deviations."""
    mean = COORDINATES * similarity
    return max(1, math.floor(mean - 5 * math.sqrt(mean * (1 - similarity))))


def _prefixes(nodes: DataFrame, agreeing: int) -> DataFrame:
    """Each node under its rarest shared coordinate-value pairs, as many as
    ensure that nodes agreeing in ``agreeing`` pairs meet at least once."""
    postings = nodes.select("doc_id", "n_shingles", F.explode("pairs").alias("pair"))
    shared = postings.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    return (postings.join(shared, "pair").groupBy("doc_id", "n_shingles")
            .agg(F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("by_frequency"))
            .where(F.size("by_frequency") >= agreeing)
            .select("doc_id", "n_shingles", F.explode(
                F.expr(f"slice(by_frequency, 1, size(by_frequency) - {agreeing - 1})")).alias("entry"))
            .select("doc_id", "n_shingles", "entry.pair"))


def _blocks(postings: DataFrame) -> DataFrame:
    """The lists to compare, once where several hold the same nodes, with each
    node repeated for every pair of blocks that its own block is in."""
    lists = (postings.groupBy("pair")
             .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
                  F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.bit_xor(F.hash("doc_id")).alias("more"))
             .where("n > 1").groupBy("n", "size", "members", "more").agg(F.min("pair").alias("pair"))
             .select("pair", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("parts")))
    return (postings.join(lists, "pair")
            .withColumn("own", F.expr("pmod(xxhash64(doc_id, 1), parts)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
            .where("parts = 1 or own <> other")
            .select("doc_id", "pair", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), width)
        sums = np.array([[x.sum(dtype=np.uint64), (x * (x >> np.uint64(7))).sum(dtype=np.uint64)] for x in sets],
                        dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
             pa.array(sums[:, 0]), pa.array(sums[:, 1]),
             pa.array([minhash(x) if len(x) else [] for x in sets], pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_low", "set_high", "pairs"])


def minhash(shingles: np.ndarray) -> np.ndarray:
    """One number for each coordinate-value pair: the coordinate in the high
    half, the least of the permuted hashes in the low half."""
    numbers = np.random.default_rng(7)
    factors = numbers.integers(0, 2**64, COORDINATES, dtype=np.uint64) | np.uint64(1)
    shifts = numbers.integers(0, 2**64, COORDINATES, dtype=np.uint64)
    least = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[start:start + (1 << 14), None]
        np.minimum(least, (part * factors + shifts).min(axis=0), out=least)
    return ((np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | (least >> np.uint64(32))).view(np.int64)


def _links(table: pa.Table, width: int, percent: int, agreeing: int) -> pa.Table:
    """Links that connect the documents of two blocks as all their links would."""
    ids = table.column("doc_id").to_numpy()
    sets = shingle_sets(table.column("text").combine_chunks(), width)
    found = spanning_links(sets, percent, agreeing)
    return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})


def spanning_links(sets: list[np.ndarray], percent: int, agreeing: int) -> np.ndarray:
    """Search outwards from each set in turn; every set is expanded once, and
    only sets not reached yet are counted as found."""
    sizes = np.array([len(x) for x in sets])
    signatures = np.array([minhash(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    own = np.split(codes, np.cumsum(sizes)[:-1])
    fresh, found = np.ones(len(sets), dtype=bool), []
    for seed in range(len(sets)):
        frontier = [seed] if fresh[seed] else []
        fresh[seed] = False
        while frontier:
            at = frontier.pop()
            near = np.flatnonzero(fresh)
            near = near[(signatures[near] == signatures[at]).sum(axis=1) >= agreeing]
            if not len(near):
                continue
            starts, lengths = lists[own[at]], np.diff(lists)[own[at]]
            entries = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(owners[entries], minlength=len(sets))[near]
            near = near[100 * common >= percent * (sizes[near] + sizes[at] - common)]
            fresh[near] = False
            frontier += near.tolist()
            found += [(at, x) for x in near.tolist()]
    return np.array(found, dtype=np.int64).reshape(-1, 2)
