"""What each field adds to a person's predicted risk.

Every node of a tree has a leaving share, that of the training rows in it. On
the way from the root to a leaf each split changes the share, and the change
belongs to the field that the split tests. A forest's risk is thus the mean
share at the roots plus the changes of all fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Nodes(NamedTuple):
    """The nodes of all trees of a forest, one after the other. A leaf is its
    own child; ``slot`` is the feature that a node tests and ``share`` the
    leaving share."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    share: np.ndarray


def load_nodes(spark: SparkSession, forest_folder: str) -> Nodes:
    """Read the nodes of a saved forest. Their number depends on the forest's
    settings alone, not on the data it was trained on."""
    rows = (spark.read.parquet(f"{forest_folder}/data").select("treeID", "nodeData.*")
            .orderBy("treeID", "id").select(
                "treeID", "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("slot"),
                F.col("split.numCategories").alias("categories"), F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
                F.coalesce(F.get("impurityStats", F.lit(1)), F.lit(0.0)).alias("left_rows"),
                F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b).alias("all_rows")).toPandas())
    if (rows.loc[rows.leftChild >= 0, "categories"] >= 0).any():
        raise ValueError("the forest splits on categories; only numeric features can be explained")
    starts = np.flatnonzero(rows.id == 0)
    first = np.repeat(starts, np.diff([*starts, len(rows)]))
    leaf, own = rows.leftChild.to_numpy() < 0, np.arange(len(rows))
    return Nodes(starts, np.where(leaf, own, first + rows.leftChild), np.where(leaf, own, first + rows.rightChild),
                 np.where(leaf, 0, rows.slot), np.where(leaf, 0.0, rows.threshold.fillna(0.0)),
                 (rows.left_rows / rows.all_rows).to_numpy())


def field_changes(nodes: Nodes, features: np.ndarray, fields: np.ndarray, count: int) -> np.ndarray:
    """For each row of ``features``, the change of the share by each of
    ``count`` fields, averaged over the trees. ``fields`` has the number of the
    field that each slot belongs to."""
    found = np.zeros((len(features), count))
    rows = np.arange(len(features))
    for root in nodes.roots:
        at = np.full(len(features), root)
        while True:
            goes_left = features[rows, nodes.slot[at]] <= nodes.threshold[at]
            below = np.where(goes_left, nodes.left[at], nodes.right[at])
            if (below == at).all():
                break
            np.add.at(found, (rows, fields[nodes.slot[at]]), nodes.share[below] - nodes.share[at])
            at = below
    return found / len(nodes.roots)


def explain(scored: DataFrame, nodes: Nodes, slots: Sequence[str], fields: Sequence[str], keys: Sequence[str],
            features: str) -> DataFrame:
    """``keys`` with, for each of ``fields``, a row of ``field, contribution,
    base_rate, rank``: 1 for the largest contribution, ties by field name.

    ``scored`` holds the vectors that the forest was applied to in column
    ``features``; ``slots`` names the field of each of their elements."""
    numbers = np.array([list(fields).index(x) for x in slots])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            changes = field_changes(nodes, vectors, numbers, len(fields)) if len(batch) else np.empty((0, len(fields)))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(fields)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in keys), pa.ListArray.from_arrays(pa.array(ends), pa.array(changes.ravel()))],
                names=[*keys, "changes"])

    kinds = dict(scored.dtypes)
    changes = (scored.select(*keys, vector_to_array(features).alias("vector"))
               .mapInArrow(split, "".join(f"`{x}` {kinds[x]}, " for x in keys) + "changes array<double>"))
    parts = F.array(*[F.struct((-F.col("changes")[i]).alias("less"), F.lit(x).alias("field")) for i, x in enumerate(fields)])
    return (changes.select(*keys, F.posexplode(F.array_sort(parts)).alias("place", "part"))
            .select(*keys, "part.field", (F.lit(0.0) - F.col("part.less")).alias("contribution"),
                    F.lit(float(nodes.share[nodes.roots].mean())).alias("base_rate"), (F.col("place") + 1).alias("rank")))
