"""Groups of similar documents, joined over trees of token bitmaps."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from workforce.llm.batches import shingle_sets, slices
from workforce.llm.components import connected_components
from workforce.llm.storage import possibly_among, written

#: Trees that a document stands in, and least hashes that all documents of a
#: tree share. Two documents with a similarity of 0.9 share none of the trees
#: with a chance of 0.00000016.
TREES, SHARED = 12, 3
#: Shingles of one block of a tree; a task joins two blocks.
BLOCK_SHINGLES = 400_000
#: Children of a node, which are documents at the lowest level.
CHILDREN = 8
#: Bits of a bitmap in the trees, at most, and of the small one that goes ahead
#: of a text.
MOST_BITS, FIRST_BITS = 1 << 16, 1 << 12


def group_similar(documents: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more, and group what is linked.

    Returns for every row of ``documents`` (``doc_id, text``; other columns
    are ignored): ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id`` (the smallest doc_id reachable over links, its own if
    there are none). Null and blank texts have no shingles and are linked with
    nothing; rows without a doc_id have no component. A repeated row repeats
    its result.

    Documents with equal sets stand in the trees once. Those that share some
    least hashes of their shingles form a tree, whose nodes hold the OR of the
    bitmaps below them and the range of set sizes; see :func:`linked_sets` for
    the search. A tree too large for one task is cut into blocks, of which
    each is first joined with one and the same. That links most of a large
    group of copies, and only what isn't linked by then is joined with all
    blocks, so the work doesn't grow with the square of the group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(texts.mapInArrow(
        lambda batches: _sketch(batches, width, percent),
        "doc_id long, n_shingles long, set_low long, set_high long, trees array<long>, bits binary"))
    nodes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_low", "set_high")
             .agg(F.min(F.struct("doc_id", "n_shingles", "trees", "bits")).alias("node")).select("set_low", "set_high", "node.*"))
    entries = written(_entries(nodes))

    def joined(cells: DataFrame) -> DataFrame:
        near = written(cells.groupBy("tree", "low", "high").applyInArrow(
            lambda table: _promising(table, percent), "tree long, doc_id long, component long, low long, high long"))
        return written(near.join(possibly_among(texts, near, "doc_id"), "doc_id").groupBy("tree", "low", "high")
                       .applyInArrow(lambda table: _links(table, width, percent), "a long, b long"))

    links = joined(_first_cells(entries))
    components = connected_components(links)
    large = entries.where("parts > 2")
    if not large.isEmpty():
        components = connected_components(links.unionByName(joined(_other_cells(large, components))))
    found = (nodes.select("set_low", "set_high", F.col("doc_id").alias("node")).join(components, "node", "left")
             .select("set_low", "set_high", F.coalesce("component", "node").alias("smallest")))
    return (sketches.join(found, ["set_low", "set_high"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id")))


def _sketch(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and trees of each text's set. A set so small that one more
    shingle makes it dissimilar stands in no tree."""
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), width)
        digests = np.array([[x.sum(dtype=np.uint64), (x * (x >> np.uint64(7))).sum(dtype=np.uint64)] for x in sets],
                           dtype=np.uint64).reshape(-1, 2).view(np.int64)
        trees = [tree_keys(x) if 100 * len(x) >= percent * (len(x) + 1) else [] for x in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(digests[:, 0]),
             pa.array(digests[:, 1]), pa.array(trees, pa.list_(pa.int64())),
             pa.array([bitmap(x, FIRST_BITS).tobytes() if len(y) else None for x, y in zip(sets, trees)], pa.binary())],
            names=["doc_id", "n_shingles", "set_low", "set_high", "trees", "bits"])


def tree_keys(shingles: np.ndarray) -> np.ndarray:
    """The trees of a set: each is named by the least values of the set under
    several hash functions."""
    numbers = np.random.default_rng(11)
    factors = numbers.integers(0, 2**64, TREES * SHARED, dtype=np.uint64) | np.uint64(1)
    shifts = numbers.integers(0, 2**64, TREES * SHARED, dtype=np.uint64)
    least = np.full(TREES * SHARED, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        np.minimum(least, (shingles[start:start + (1 << 14), None] * factors + shifts).min(axis=0), out=least)
    keys = np.arange(TREES, dtype=np.uint64)
    for values in least.reshape(TREES, SHARED).T:
        keys = (keys ^ values) * np.uint64(0xFF51AFD7ED558CCD)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _entries(nodes: DataFrame) -> DataFrame:
    """``tree, doc_id, n_shingles, parts`` for trees of two documents or more,
    with the blocks they need; of trees with the same documents only one."""
    posted = nodes.select("doc_id", "n_shingles", F.explode("trees").alias("tree"))  # without the bitmaps
    trees = (posted.groupBy("tree")
             .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
                  F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.bit_xor(F.hash("doc_id")).alias("more"))
             .where("n > 1").groupBy("n", "size", "members", "more").agg(F.min("tree").alias("tree"))
             .select("tree", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("parts")))
    return posted.join(trees, "tree").join(nodes.select("doc_id", "bits"), "doc_id")


def _block(parts: str) -> Column:
    return F.expr(f"pmod(xxhash64(doc_id, 1), {parts})")


def _first_cells(entries: DataFrame) -> DataFrame:
    """Each block of a tree beside its first one."""
    own = entries.withColumn("own", _block("parts"))
    beside = F.when(F.col("own") > 0, F.array("own")).when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(1).cast("long"), F.col("parts") - 1))
    return own.select("tree", "doc_id", "n_shingles", "bits", F.col("doc_id").alias("component"), F.lit(0).cast("long").alias("low"),
                      F.explode(beside).alias("high"))


def _other_cells(entries: DataFrame, components: DataFrame) -> DataFrame:
    """What isn't in a tree's largest component yet, beside all of the tree."""
    known = written(entries.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = known.groupBy("tree", "component").agg(F.sum("n_shingles").alias("size"))
    trees = (sizes.groupBy("tree").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"))
             .where(F.col("all") > F.col("main.size"))
             .select("tree", F.col("main.component").alias("main"), F.ceil(F.col("main.size") / BLOCK_SHINGLES).alias("mains"),
                     F.ceil((F.col("all") - F.col("main.size")) / BLOCK_SHINGLES).alias("others")))
    known = known.join(trees, "tree").withColumn("own", F.when(F.col("component") == F.col("main"), -1 - _block("mains"))
                                                 .otherwise(_block("others")))
    # Blocks of the main component have negative numbers, and aren't joined with each other.
    beside = F.when(F.col("own") < 0, F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).otherwise(
        F.filter(F.sequence(-F.col("mains"), F.col("others") - 1), lambda x: (x != F.col("own")) | (F.col("others") == 1)))
    return (known.withColumn("other", F.explode(beside))
            .select("tree", "doc_id", "n_shingles", "bits", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def _promising(table: pa.Table, percent: int) -> pa.Table:
    """The rows whose sets may be similar to another's, by their bitmaps."""
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(table), -1)
    sizes, everyone = table.column("n_shingles").to_numpy(), np.arange(len(table))
    sets = _Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))
    near = np.zeros(len(table), dtype=bool)
    for start in range(0, len(table), 8):
        own = everyone[start:start + 8][~near[start:start + 8]]
        if len(own):
            found = _reachable(sets, own, everyone, percent)
            found[np.arange(len(own)), own] = False
            near |= found.any(axis=0)
            near[own] |= found.any(axis=1)
    return table.filter(pa.array(near)).select(["tree", "doc_id", "component", "low", "high"])


def _links(table: pa.Table, width: int, percent: int) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    found = linked_sets(shingle_sets(table.column("text").combine_chunks(), width), percent, table.column("component").to_numpy())
    return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})


class _Level(NamedTuple):
    """One level of a tree: for each node the OR of the bitmaps below it, the
    least and the largest set, and by how much any set exceeds its bits."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    surplus: np.ndarray


def linked_sets(sets: list[np.ndarray], percent: int, components: np.ndarray) -> np.ndarray:
    """Pairs of similar sets, enough to connect all that are linked; sets of
    one component count as connected.

    The sets are the leaves of a tree, which is walked against itself: a pair
    of nodes leads to the pairs of their children, unless no set of one can
    reach the similarity with one of the other. Common tokens set common bits,
    so there are at most as many as common bits, and the surplus of tokens over
    bits. A pair is also left out if all below it is connected already.
    """
    sizes = np.array([len(x) for x in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    order = np.lexsort(([x[0] for x in sets], sizes))  # neighbours are alike in size
    levels = _levels([sets[x] for x in order], sizes[order])
    own = np.unique(components, return_inverse=True)[1][order]
    marked = np.zeros(max(x.max() for x in codes) + 1, dtype=bool)
    found = []
    top = len(levels) - 1
    pairs = [(top, 0, 0)]
    while pairs:
        level, a, b = pairs.pop()
        if level:
            below = levels[level - 1]
            left, right = (np.arange(x * CHILDREN, min((x + 1) * CHILDREN, len(below.least))) for x in (a, b))
            rows, columns = np.nonzero(_reachable(below, left, right, percent))
            span = CHILDREN ** (level - 1)
            # The last is taken first: a node with itself before it meets others.
            for x, y in sorted(zip(left[rows].tolist(), right[columns].tolist()), key=lambda pair: pair[0] - pair[1]):
                if x < y or x == y and level > 1:
                    first = own[x * span]
                    if (own[x * span:(x + 1) * span] != first).any() or (own[y * span:(y + 1) * span] != first).any():
                        pairs.append((level - 1, x, y))
        elif own[a] != own[b]:
            here, there = order[a], order[b]
            marked[codes[here]] = True
            common = np.count_nonzero(marked[codes[there]])
            marked[codes[here]] = False
            if 100 * common >= percent * (sizes[here] + sizes[there] - common):
                own[own == own[b]] = own[a]
                found.append((here, there))
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def bitmap(shingles: np.ndarray, width: int) -> np.ndarray:
    """``width`` bits, a power of two, with one set for each shingle."""
    row = np.zeros(width, dtype=bool)
    row[shingles >> np.uint64(65 - width.bit_length())] = True
    return np.packbits(row).view(np.uint64)


def _levels(sets: list[np.ndarray], sizes: np.ndarray) -> list[_Level]:
    """The levels of a tree over the sets, from the sets themselves to the root."""
    width = min(MOST_BITS, max(64, 1 << int(64 * np.median(sizes)).bit_length()))
    packed = np.stack([bitmap(x, width) for x in sets])
    levels = [_Level(packed, sizes, sizes, sizes - np.bitwise_count(packed).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].least) > 1:
        starts, last = np.arange(0, len(levels[-1].least), CHILDREN), levels[-1]
        levels.append(_Level(np.bitwise_or.reduceat(last.bits, starts), np.minimum.reduceat(last.least, starts),
                             np.maximum.reduceat(last.most, starts), np.maximum.reduceat(last.surplus, starts)))
    return levels


def _reachable(nodes: _Level, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which nodes on the left may hold a set similar to one on the right."""
    common = np.bitwise_count(nodes.bits[left][:, None] & nodes.bits[right]).sum(axis=2, dtype=np.int64)
    common += np.minimum(nodes.surplus[left][:, None], nodes.surplus[right])
    near = 100 * nodes.most[left][:, None] >= percent * nodes.least[right]
    near &= 100 * nodes.most[right] >= percent * nodes.least[left][:, None]
    return near & ((100 + percent) * common >= percent * (nodes.least[left][:, None] + nodes.least[right]))
