"""Periodic runs against brute force; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from rinkcast.llm.periodic_runs import periodic_runs, repetitions, strongest_run


def brute_force(words):
    """Each stretch that repeats at least once, with its smallest period, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period:
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_every_run_of_random_and_looping_texts_is_found_once():
    draw = random.Random(7)
    for _ in range(5000):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(30))]
        words += words[:draw.randrange(1, 8)] * draw.randrange(6)
        assert repetitions(words) == brute_force(words)


def test_texts_keep_the_first_period_of_their_runs(spark):
    loop = "start " + "a b c " * 5 + "a end"
    rows = [(1, loop), (2, None), (3, ""), (4, " \n\t"), (None, "x " * 7), (None, "x " * 7), (5, "x x x x x"), (6, "á á " * 6),
            (7, "w " * 200_000), (8, "one two")]
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, text string, runs string, id string").repartition(3)
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in periodic_runs(docs).collect())
    assert got == [
        (0, 7, [(0, 7, 1)], "x"), (0, 7, [(0, 7, 1)], "x"), (1, 18, [(1, 16, 3)], "start a b c end"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 0, [], ""), (5, 5, [], "x x x x x"), (6, 6, [(0, 6, 1)], "á á"), (7, 200_000, [(0, 200_000, 1)], "w"), (8, 2, [], "one two")]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_the_run_with_most_repeats_leads_and_ties_go_to_the_first(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "- " + "c d " * 4 + "| " + "e " * 6 + "f " * 6), (2, "plain")], "doc_id long, text string")
    first, plain = sorted(strongest_run(periodic_runs(docs)).collect(), key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (4, 18, 6, 1, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,2\n18,6,1\n24,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b - c d | e f").hexdigest()
    assert (plain.n_runs, plain.start, plain.length, plain.period, plain.exponent_milli) == (0, None, None, None, None)
    assert plain.runs_sha256 == hashlib.sha256(b"").hexdigest()
