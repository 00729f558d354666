"""Consecutive-season windows, encoders and rankings on small made-up panels."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from rinkcast.operators.features import Vocabulary, feature_names, feature_vectors, one_hot
from rinkcast.operators.ranking import rank_rows
from rinkcast.operators.windows import consecutive_windows
from rinkcast.plans.panel import PANEL_COLUMNS, ordinal_encode_frame
from rinkcast.plans.windows import current_windows, labelled_windows

SEASONS = {1: [2010, 2011, 2012, 2013], 2: [2010, 2012, 2013], 3: [2013]}


def _panel(spark):
    rows = []
    for pid, seasons in SEASONS.items():
        for s in seasons:
            rows.append((pid, s, f"Player {pid}", "AAA", "C", 60, *([1.0] * 12), 100.0 + pid))
    schema = ", ".join(f"{c} {t}" for c, t in zip(PANEL_COLUMNS, ["long", "int", "string", "string", "string", "int"]
                                                   + ["double"] * 13))
    return spark.createDataFrame(rows, schema)


def test_training_windows_need_consecutive_seasons(spark):
    panel = _panel(spark)
    counts = {k: labelled_windows(panel, k).count() for k in (1, 2, 3)}
    assert counts == {1: 4, 2: 2, 3: 1}
    k1 = sorted((r["playerId"], r["target_season"]) for r in labelled_windows(panel, 1).collect())
    assert k1 == [(1, 2011), (1, 2012), (1, 2013), (2, 2013)]


def test_current_windows_use_the_data_sets_last_seasons(spark):
    panel = _panel(spark)
    got = {k: sorted(r["playerId"] for r in current_windows(panel, k, 2013).collect()) for k in (1, 2, 3)}
    assert got == {1: [1, 2, 3], 2: [1, 2], 3: [1]}


def test_windows_carry_slots_oldest_first(spark):
    panel = _panel(spark).filter("playerId = 1")
    w = consecutive_windows(panel, "playerId", "season", 3, ["season"]).orderBy("first_period").collect()
    assert [(r["season"], r["season_1"], r["season_2"]) for r in w] == [(2010, 2011, 2012), (2011, 2012, 2013)]


def test_ordinal_codes_rank_numbers_as_numbers(spark):
    df = spark.createDataFrame([(0, 30, "x"), (1, 10, "y"), (2, None, "z"), (3, 30, "w"), (4, 20, "v")],
                               "k long, v long, Name string")
    out = ordinal_encode_frame(df).collect()
    assert {(r["k"], r["v"]) for r in out} == {(0, 2), (1, 0), (2, -1), (3, 2), (4, 1)}
    assert {r["Name"] for r in out} == {0}


def test_one_hot_with_frozen_vocabulary(spark):
    df = spark.createDataFrame([("A", "n1"), ("C", "n2"), (None, "n3")], "team string, name string")
    out = one_hot(df, Vocabulary({"team": ("A", "B")})).orderBy("team_A", ascending=False).collect()
    assert [(r["team_A"], r["team_B"]) for r in out] == [(1, 0), (0, 0), (0, 0)]
    assert "name" not in out[0].asDict()


def test_bucketed_ranking_equals_plain_window(spark):
    random.seed(7)
    rows = [(random.choice([1, 1, 1, 2, None]), random.choice([None, 1.0, 2.0] + [random.random() for _ in range(4)]), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "g int, v double, id long")
    cases = [(m, fn, rpb) for m, fn in (("row_number", F.row_number()), ("rank", F.rank()))
             for rpb in (5, 1_000_000)]          # many ranges and one
    for method, fn, rpb in cases:
        ours = rank_rows(df, ["g"], [("v", True), ("id", False)], "r", method, rows_per_range=rpb)
        w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id").asc_nulls_last())
        plain = df.withColumn("r", fn.over(w).cast("long"))
        assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0


def test_feature_vectors_follow_their_names(spark):
    """Missing and unknown teams set no indicator, missing numbers are 0, and array values come last."""
    known = Vocabulary({"team": ("AAA", "BBB"), "position": ()})
    panel = _panel(spark).filter("playerId = 1").withColumns({
        "team": F.expr("CASE season WHEN 2010 THEN 'BBB' WHEN 2011 THEN NULL WHEN 2012 THEN 'new' ELSE team END"),
        "Goals": F.when(F.col("season") != 2011, F.col("season").cast("double")),
        "more": F.array(F.col("season").cast("double"), F.lit(None).cast("double"))})
    rows = feature_vectors(labelled_windows(panel, 2, ("more",)), 2, known, ["target_season"], {"more": 2}).collect()
    names = [*feature_names(2, known), "more", "more_null", "more_1", "more_1_null"]
    found = {r.target_season: dict(zip(names, r.features.toArray(), strict=True)) for r in rows}
    picked = ["Goals", "Goals_1", "team_AAA", "team_BBB", "team_AAA_1", "team_BBB_1", "more", "more_null", "more_1"]
    assert {s: [f[n] for n in picked] for s, f in found.items()} == {
        2012: [2010, 0, 0, 1, 0, 0, 2010, 0, 2011], 2013: [0, 2012, 0, 0, 0, 0, 2011, 0, 2012]}
