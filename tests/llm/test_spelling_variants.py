"""Spelling variants against brute force; the words are made up for the tests."""

from __future__ import annotations

import random

from rinkcast.llm import spelling_variants as variants
from rinkcast.sources.tables import read_table
from tests.conftest import assert_same_rows


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def brute_force(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_apart(word, w))
        form = near[0] if near and -near[0][0] >= 2 * n else None
        rows[word] = (n, len(near), form and form[1], form and -form[0])
    full = {}
    for word, row in rows.items():
        root = word
        while rows[root][2]:
            root = rows[root][2]
        full[word] = (*row, root)
    return full


def test_composition_lists_each_pair_once():
    draw = random.Random(3)
    for _ in range(300):
        words = sorted({"".join(draw.choice("abc") for _ in range(draw.randrange(6))) for _ in range(draw.randrange(40))})
        pairs = list(variants.one_edit_pairs(variants.Acceptor(words)))
        assert sorted(tuple(sorted(p)) for p in pairs) == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_apart(a, b)]


def test_variants_equal_brute_force(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))) for _ in range(300)} | {"x" * 3000, "x" * 2999}
    counts = {w: draw.choice([3, 4, 5, 8, 20, 50, 200]) for w in words}
    texts = [w.replace("a", "A") + draw.choice([" ", "-", "1"]) for w, n in counts.items() for _ in range(n)]
    draw.shuffle(texts)
    rows = [("".join(texts[i::50]), "x", "x") for i in range(50)] + [(None, "x", "x"), ("", "x", "x"), ("rare words twice, rarer twice", "x", "x")]
    docs = spark.createDataFrame(rows, "text string, word string, form string").repartition(3)
    got = {r.word: tuple(r)[1:] for r in variants.spelling_variants(docs).collect()}
    assert got == brute_force(counts)
    assert variants.spelling_variants(docs.limit(0)).collect() == []


def test_variants_equal_reference_sql(spark, sf001):
    assert_same_rows(variants.spelling_variants(read_table(spark, sf001, "documents")), variants.VARIANTS_SQL, sf001)
