"""Merkle trees over documents, against trees built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from workforce.llm.manifest import attach_witnesses, folded_root, grow, leaf_digest


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [joined(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_appended_tree_equals_tree_built_by_levels():
    for size in (1, 2, 3, 4, 9, 10, 26, 28, 82):
        levels = next(x for x in range(9) if 3 ** x >= size)
        leaves = [joined(str(x)) for x in range(size)]
        root, witnesses = grow(leaves, levels)
        assert root == tree_root(leaves)
        for node, path in zip(leaves, witnesses):
            for before, after in path:
                node = joined(before, node, after)
            assert node == root and len(path) == levels


@pytest.fixture(scope="module")
def documents(spark):
    """Two sources over several blocks, a source with one document and one without a name."""
    return spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "lone").when(F.col("id") % 50 == 1, None).when(
            F.col("id") % 3 == 0, "Ünï").otherwise("site").alias("source"),
        F.when(F.col("id") % 9 != 2, F.concat(F.lit("text\n"), F.col("id").cast("string"))).alias("text"), F.lit("x").alias("root"))


def test_every_leaf_leads_to_the_root_of_all_sources(spark, documents):
    leaves = documents.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    found = attach_witnesses(leaves, kept=["text"]).withColumn("folded", folded_root(F.col("leaf"), F.col("witness"))).collect()
    by_source: dict[str | None, list] = {}
    for x in sorted(found, key=lambda x: x.doc_id):
        by_source.setdefault(x.source, []).append(x)
        value = "-" if x.text is None else f"{len(x.text.encode())}:{x.text}"
        assert x.leaf == joined(f"{len(str(x.doc_id))}:{x.doc_id}", value)
    subroots = {source: tree_root([x.leaf for x in rows]) for source, rows in by_source.items()}
    root = tree_root([subroots[x] for x in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    assert len(found) == 4000 and len(subroots) == 4
    assert all(x.subroot == subroots[x.source] and x.root == x.folded == root for x in found)


def test_a_changed_document_leads_elsewhere(spark, documents):
    leaves = documents.select("doc_id", "source", leaf_digest(F.col("text")).alias("leaf"),
                              leaf_digest(F.concat("text", F.lit(" "))).alias("changed"))
    found = attach_witnesses(leaves, kept=["changed"]).where("leaf <> changed")
    assert found.where(folded_root(F.col("changed"), F.col("witness")) == F.col("root")).isEmpty()


def test_repeated_rows_nulls_and_no_rows(spark):
    rows = [(None, None, "a"), (1, "s", "b"), (1, "s", "b"), (1, "s", "a")]
    table = spark.createDataFrame([(x, y, joined(z)) for x, y, z in rows], "doc_id long, source string, leaf string")
    found = attach_witnesses(table).collect()
    root = joined(joined("a"), joined(*sorted(map(joined, "abb"))))
    assert len(found) == 4 and {x.root for x in found} == {root}
    assert attach_witnesses(table.limit(0)).collect() == []
