"""Spelling variants, against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from workforce.llm import spelling
from workforce.llm.spelling import LONGEST, group_variants, words_of


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts: Counter) -> dict[str, tuple]:
    words = {x: n for x, n in counts.items() if x is not None and len(x) >= 5 and n >= 3}
    links = {x: [y for y in words if near(x, y)] for x in words}
    forms = {}
    for x, others in links.items():
        best = min(others, key=lambda y: (-words[y], y), default=None)
        if best and words[best] >= 2 * words[x]:
            forms[x] = best

    def root(x: str) -> str:
        return root(forms[x]) if x in forms else x

    return {x: (x, forms.get(x), root(x), words[x], len(links[x]), words.get(forms.get(x))) for x in words}


def test_variants_equal_all_pairs(spark):
    """Made-up words of few letters, so that many are near each other, and
    very long ones around the length from which they leave the trie."""
    numbers = random.Random(2)
    words = {"".join(numbers.choices("abñ", k=numbers.randint(4, 8))) for _ in range(250)}
    for size in (LONGEST - 1, LONGEST, LONGEST + 1, 3000):
        word = "".join(numbers.choices("abc", k=size))
        for at in (0, 1, size // 2, size - 1):
            words |= {word, word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:]}
    words |= {"aaaaa" * 30, "aaaaa" * 30 + "a", "a" * 12, "a" * 13}
    counts = Counter({word: 2 ** numbers.randint(1, 5) for word in words})
    counts[None] = 5
    table = spark.createDataFrame([(x, "?") for x, n in counts.items() for _ in range(n)], "word string, form string")
    found = {x.word: tuple(x) for x in group_variants(table).collect()}
    assert found == expected(counts)
    assert any(x[1] != x[2] for x in found.values() if x[1]) and any(len(x) > LONGEST for x in found)


def test_no_table_is_gathered_on_the_driver(spark, monkeypatch):
    plans, written = [], spelling.written

    def noted(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return written(table)

    monkeypatch.setattr(spelling, "written", noted)
    words = ["hello"] * 9 + ["hallo"] * 3 + ["a" * LONGEST] * 9 + ["a" * LONGEST + "b"] * 3
    plans.append(group_variants(spark.createDataFrame([(x,) for x in words], "word string"))
                 ._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in x for x in plans) > 3 and not any("Broadcast" in x for x in plans)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_runs_of_letters(spark):
    table = spark.createDataFrame([(1, "Don't STOP, Éclair2x\nnaïve-Ωmega"), (2, None), (3, "")], "doc_id long, text string")
    assert [(x.doc_id, x.word) for x in words_of(table).collect()] == [
        (1, x) for x in ("don", "t", "stop", "Éclair", "x", "naïve", "mega")]
