"""Combinations of circumstances that many leavers share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import is_leaver
from workforce.functions.numeric import safe_ratio

#: People whose bitmaps one task counts.
PEOPLE_PER_TASK = 100_000


def leaving_patterns(people: DataFrame, fields: Sequence[str], percent: int = 5) -> DataFrame:
    """The patterns that at least ``percent`` % of all leavers match, with how
    many others match them too.

    A pattern fixes the values of two or more of ``fields``. Returns
    ``pattern`` ('Field=value' in the order of ``fields``), ``leavers``,
    ``employees``, ``leave_rate`` and ``lift``, that rate divided by the rate
    of all ``people``, who have one row each. Without leavers there are none.

    Patterns grow by one part a round: only one whose parts but any one are
    patterns of enough leavers can be one itself. A round counts its patterns
    over bitmaps, which have a bit for each person and part. However many
    people there are, at most 100 / ``percent`` * 2 ** fields patterns exist.
    """
    # A part's place in the list stands before it, so that parts sort by it.
    part = [F.concat(F.lit(f"{i:03}{field}="), F.col(field).cast("string")) for i, field in enumerate(fields)]
    people = people.select(is_leaver().alias("left"), F.array_compact(F.array(*part)).alias("parts"))
    people = people.persist(StorageLevel.MEMORY_AND_DISK)
    totals = people.agg(F.count(F.lit(1)).alias("people"), F.count_if("left").alias("leavers")).first()
    least = max(1, -(-percent * totals.leavers // 100))
    shared = sorted(x.part for x in people.where("left").select(F.explode("parts").alias("part")).groupBy("part").count()
                    .where(F.col("count") >= least).collect())  # at most 100 / percent of each field
    flags = F.array("left", *[F.array_contains("parts", F.lit(x)) for x in shared])
    bitmaps = (people.coalesce(max(1, ceil(totals.people / PEOPLE_PER_TASK))).select(flags.alias("flags"))
               .mapInArrow(_bitmaps, "bits binary").persist(StorageLevel.MEMORY_AND_DISK))
    found, known = [], [(i,) for i in range(1, len(shared) + 1)]
    try:
        while sets := _longer(known, [x[:3] for x in shared]):
            counts = (bitmaps.mapInArrow(_counter(np.array(sets)), "place long, leavers long, employees long").groupBy("place")
                      .agg(F.sum("leavers").alias("leavers"), F.sum("employees").alias("employees"))
                      .where(F.col("leavers") >= least).collect())
            found += [([shared[i - 1][3:] for i in sets[x.place]], x.leavers, x.employees) for x in counts]
            known = sorted(sets[x.place] for x in counts)
    finally:
        bitmaps.unpersist()
        people.unpersist()
    rate = safe_ratio(F.col("leavers"), F.col("employees"))
    return (people.sparkSession.createDataFrame(found, "pattern array<string>, leavers long, employees long")
            .select("*", rate.alias("leave_rate"), (rate / (totals.leavers / max(totals.people, 1))).alias("lift")))


def _longer(known: list[tuple[int, ...]], field: list[str]) -> list[tuple[int, ...]]:
    """Sets of one more part, of another field, whose subsets are all ``known``."""
    held, sets = set(known), []
    for start, group in groupby(known, key=lambda x: x[:-1]):
        for a, b in combinations([x[-1] for x in group], 2):
            longer = (*start, a, b)
            if field[a - 1] != field[b - 1] and all(longer[:i] + longer[i + 1:] in held for i in range(len(start))):
                sets.append(longer)
    return sets


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of people the bitmaps of their flags, one after the
    other, in whole 64-bit words."""
    for batch in batches:
        if len(batch):
            flags = batch.column("flags").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            bits = np.packbits(np.pad(flags.T, ((0, 0), (0, -len(batch) % 64))), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([flags.shape[1].to_bytes(8, "little") + bits.tobytes()])], names=["bits"])


def _counter(sets: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the leavers and all people who have every flag of a set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leavers, employees = np.zeros(len(sets), dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
        for batch in batches:
            for packed in batch.column("bits"):
                words = np.frombuffer(packed.as_buffer(), dtype=np.uint64)
                bits = words[1:].reshape(int(words[0]), -1)
                for start in range(0, len(sets), 1_024):
                    some = slice(start, start + 1_024)
                    held = bits[sets[some, 0]]
                    for column in sets[some, 1:].T:
                        held &= bits[column]
                    employees[some] += np.bitwise_count(held).sum(axis=1, dtype=np.int64)
                    leavers[some] += np.bitwise_count(held & bits[0]).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(leavers), pa.array(employees)],
                                         names=["place", "leavers", "employees"])

    return count
