"""Merkle trees over documents: one tree per source, and one over all sources.

Every document gets a witness, the digests beside its path to the root. Who
holds only the root can then tell whether a document belongs to the dataset
unchanged, without any other document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from workforce.llm.storage import written

#: Nodes under one parent.
ARITY = 3
#: Levels that one task builds above a block, and nodes of such a block.
LEVELS = 6
BLOCK = ARITY ** LEVELS
WITNESS = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of a row: each value as its length in UTF-8 bytes, a colon
    and its text, or as a dash if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts]), 256)


def attach_witnesses(leaves: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Build the trees over ``leaves`` and give each leaf its witness.

    ``leaves`` has ``doc_id, source, leaf`` (lower-case hex); of its other
    columns those named in ``kept`` are returned too. Within a source leaves
    stand by doc_id, null first, and equal ones by leaf. Every three nodes in a
    row, or what is left at the end, have the SHA-256 of their joined digests as
    parent, up to one node, the source's ``subroot``. The subroots, by source
    (null first, then by UTF-8 bytes), are joined to one ``root`` in the same way.

    Returns ``doc_id, source, leaf, subroot, root, witness`` for every row,
    repeated ones too. The witness has an entry for each level from the leaf to
    the root: the digests before and after the path, in order. An empty table
    has no root and gives no rows.

    Leaves are numbered over ranges of the sorted table and cut into blocks of
    729, so a source of any size spreads over many tasks. A task appends the
    leaves of a block one by one; the blocks' roots are then appended as the
    leaves of the next round, which has 1/729 of the rows.
    """
    others = [x for x in kept if x not in ("doc_id", "source", "leaf")]
    nodes = leaves.select("doc_id", "source", "leaf", *others, F.col("leaf").alias("digest"), _tree(F.col("source")).alias("tree"))
    found = _witnessed(_placed(nodes, "doc_id", "digest"), _join_sources)
    return found.select("doc_id", "source", "leaf", "subroot", "root", "witness", *others)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to: the dataset's own if
    neither has changed."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _tree(source: Column) -> Column:
    """Names that sort like the sources, with a null one first."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """The nodes with their ``position`` in their tree, from 0, and its ``size``."""
    ranges = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    tree = Window.partitionBy("tree")
    runs = (ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
            .select("tree", "part", F.sum("n").over(tree).alias("size"),
                    (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (ranges.join(runs, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def _witnessed(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes with ``witness, subroot, root``. ``above`` gives the same for
    the top of each tree."""
    block = F.expr(f"position div {BLOCK}")
    columns = "".join(f"`{name}` {kind}, " for name, kind in nodes.dtypes)
    grown = written(nodes.repartition("tree", block).sortWithinPartitions("tree", "position")
                    .mapInArrow(_append, f"{columns} peak string, own {WITNESS}"))
    tops = grown.where(f"position % {BLOCK} = 0").select(
        "tree", block.alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("peak").alias("digest"))
    further = (tops.agg(F.max("size")).first()[0] or 0) > 1
    upper = (_witnessed(tops, above) if further else above(tops)).select(
        F.col("tree").alias("upper_tree"), F.col("position").alias("block"), F.col("witness").alias("rest"), "subroot", "root")
    return (grown.join(upper, (F.col("tree") == F.col("upper_tree")) & (block == F.col("block")))
            .withColumn("witness", F.concat("own", "rest")).drop("upper_tree", "block", "rest", "own", "peak"))


def _join_sources(tops: DataFrame) -> DataFrame:
    """Join the sources' trees, each at its top, to one."""
    nodes = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    joined = _witnessed(_placed(nodes, "name"), lambda top: top.select(
        "tree", "position", F.array().cast(WITNESS).alias("witness"), F.lit(None).cast("string").alias("subroot"),
        F.col("digest").alias("root")))
    return joined.select(F.col("name").alias("tree"), F.lit(0).alias("position"), "witness",
                         F.col("digest").alias("subroot"), "root")


def _append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to every node the witness within its block, and the block's root."""
    for block in _whole_blocks(batches):
        peak, witnesses = grow(block.column("digest").to_pylist(), _levels(block.column("size")[0].as_py()))
        entries = pa.array([{"before": x, "after": y} for path in witnesses for x, y in path],
                           pa.struct([("before", pa.string()), ("after", pa.string())]))
        ends = np.concatenate([[0], np.cumsum([len(path) for path in witnesses])])
        yield pa.RecordBatch.from_arrays(
            [*block.columns, pa.array([peak] * len(block)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)],
            names=[*block.schema.names, "peak", "own"])


def _levels(size: int) -> int:
    """Levels between a block's nodes and its root, in a tree of ``size`` nodes."""
    return next((level for level in range(LEVELS) if ARITY ** level >= size), LEVELS)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted rows again, a block at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        trees = batch.column("tree").dictionary_encode()
        codes = trees.indices.to_numpy().astype(np.int64)
        blocks = batch.column("position").to_numpy() // BLOCK
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(blocks) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if start < end:
                own = (trees.dictionary[int(codes[start])].as_py(), int(blocks[start]))
                if held and own != last:
                    yield pa.concat_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = own
    if held:
        yield pa.concat_batches(held)


class _Subtree:
    """A finished subtree whose parent is still open: its digest, the leaves
    ``first`` to ``until``, and the part of their witness that is known so far."""

    __slots__ = ("digest", "first", "until", "before", "after")

    def __init__(self, digest: str, first: int, until: int, before: str):
        self.digest, self.first, self.until, self.before, self.after = digest, first, until, before, ""


def grow(digests: Sequence[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append digests one by one to a tree of ``levels`` levels. Returns its
    root and the witness of each digest.

    A subtree that is finished knows the siblings before it; each sibling
    finished later is added to it. With its last sibling the parent is finished
    and takes part one level higher.
    """
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    unfinished: list[list[_Subtree]] = [[] for _ in range(levels + 1)]

    def append(level: int, digest: str, first: int, until: int) -> None:
        siblings = unfinished[level]
        for earlier in siblings:
            earlier.after += digest
        siblings.append(_Subtree(digest, first, until, "".join(x.digest for x in siblings)))
        if len(siblings) == ARITY and level < levels:
            finish(level)

    def finish(level: int) -> None:
        siblings, unfinished[level] = unfinished[level], []
        for x in siblings:
            for leaf in range(x.first, x.until):
                witnesses[leaf].append((x.before, x.after))
        parent = hashlib.sha256("".join(x.digest for x in siblings).encode()).hexdigest()
        append(level + 1, parent, siblings[0].first, siblings[-1].until)

    for leaf, digest in enumerate(digests):
        append(0, digest, leaf, leaf + 1)
    for level in range(levels):
        if unfinished[level]:
            finish(level)
    return unfinished[levels][0].digest, witnesses
