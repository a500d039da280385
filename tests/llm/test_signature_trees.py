"""Grouping similar documents, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforce.llm import signature_trees
from workforce.llm.signature_trees import group_similar, linked_sets
from workforce.llm.storage import possibly_among


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    def shingles(text: str | None) -> frozenset:
        words = "".join(x.lower() if x.isascii() else x for x in text or "").split()
        return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()

    sets = {x: shingles(text) for x, text in texts.items()}
    component = {x: x for x in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {x: low if y == high else y for x, y in component.items()}
    return {x: (len(sets[x]), component[x]) for x in texts}


def made_texts() -> dict[int, str | None]:
    """Texts of made-up words: chains of ever more changed copies, a passage
    shared by unlike texts, exact copies, short and empty texts."""
    numbers = random.Random(5)
    words = [f"w{x}" for x in range(3000)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "a b c", "a b c d", "x " * 4000]
    passage = numbers.choices(words, k=80)
    for _ in range(25):
        text = numbers.choices(words, k=numbers.randint(20, 200))
        texts += [" ".join(text)] * 2
        for _ in range(numbers.choice([0, 3, 12])):
            text = list(text)
            text[numbers.randrange(len(text))] = numbers.choice(words)
            texts.append(" ".join(text).upper())
        texts.append(" ".join(passage + numbers.choices(words, k=60)))
    numbers.shuffle(texts)
    return dict(enumerate(texts, start=3))


@pytest.mark.parametrize("block", [signature_trees.BLOCK_SHINGLES, 300])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(signature_trees, "BLOCK_SHINGLES", block)
    texts = made_texts()
    table = spark.createDataFrame([(x, y, "own") for x, y in texts.items()], "doc_id long, text string, component_id string")
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in group_similar(table).collect()}
    assert found == expected(texts)
    assert len(set(found.values())) < len(texts)


def test_repeated_rows_and_rows_without_an_id(spark):
    text = " ".join(map(str, range(40)))
    table = spark.createDataFrame([(5, text), (5, text), (4, text + " more"), (None, text)], "doc_id long, text string")
    assert sorted(map(tuple, group_similar(table).collect()), key=str) == [(4, 39, 4), (5, 38, 4), (5, 38, 4), (None, 38, None)]
    assert group_similar(table.limit(0)).collect() == []


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "key").withColumn("text", F.lit("x"))
    kept = {x.key for x in possibly_among(rows, rows.where("key % 100 = 0"), "key").collect()}
    assert kept >= set(range(-20_000, 20_000, 100)) and len(kept) < 410
    assert possibly_among(rows, rows.limit(0), "key").isEmpty()


def test_tree_search_finds_what_connects_all_linked_sets():
    numbers = np.random.default_rng(3)
    sets = []
    for size in (10, 60, 300):
        for _ in range(12):
            base = numbers.integers(0, 2**64, size, dtype=np.uint64)
            for change in range(4):
                base = np.concatenate([base[change:], numbers.integers(0, 2**64, change, dtype=np.uint64)])
                sets.append(np.unique(base))
    wanted = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            common = len(np.intersect1d(x, y))
            if 100 * common >= 90 * (len(x) + len(y) - common):
                wanted = [wanted[b] if w == wanted[a] else w for w in wanted]
    got = list(range(len(sets)))
    links = linked_sets(sets, 90, np.arange(len(sets)))
    for a, b in links.tolist():
        assert got[a] != got[b]  # no link within what is connected already
        got = [got[b] if g == got[a] else g for g in got]
    groups = [{tuple(i for i, x in enumerate(own) if x == y) for y in own} for own in (wanted, got)]
    assert groups[0] == groups[1] and len(groups[0]) < len(sets)
