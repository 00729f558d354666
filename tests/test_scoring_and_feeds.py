"""Scores, pivot, links and line parsing on small rows built here.

All names, teams and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from rinkcast.functions.scoring import weighted_score
from rinkcast.operators.link import box_link_side, fingerprint_pairs
from rinkcast.operators.pivot import pivot_latest
from rinkcast.presets import BOXSCORE_RAW_SCHEMA, METRICS, SITUATIONAL_SCHEMA
from rinkcast.sources.boxscore import parse_boxscore, rejected_lines

V2 = {"Goals": Decimal("5"), "Assists": Decimal("3"), "Plus_Minus": Decimal("1.5"),
      "PIM": Decimal("-0.25"), "PP_Goals": Decimal("4"), "PP_Assists": Decimal("2"),
      "SH_Goals": Decimal("6"), "SH_Assists": Decimal("4"), "Faceoffs_Won": Decimal("0.25"),
      "Faceoffs_Lost": Decimal("-0.15"), "Hits": Decimal("0.5"), "Blocked_Shots": Decimal("0.75")}
LEGACY = {k: v for k, v in list(V2.items())[:8]}
LEGACY["Plus_Minus"] = Decimal("6.5")
SAMPLE = {"Goals": 10, "Assists": 20, "Plus_Minus": -4, "PIM": 8, "PP_Goals": 3, "PP_Assists": 5,
          "SH_Goals": 1, "SH_Assists": 0, "Faceoffs_Won": 100, "Faceoffs_Lost": 80, "Hits": 30,
          "Blocked_Shots": 12}


def _sample_frame(spark, rows):
    cols = list(SAMPLE)
    rows = [tuple(None if v is None else float(v) for v in r) for r in rows]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))


def test_weighted_score_sample_and_missing_value(spark):
    df = _sample_frame(spark, [tuple(SAMPLE.values()), tuple(None if k == "Hits" else v for k, v in SAMPLE.items())])
    got = [r[0] for r in df.select(weighted_score(V2, df.columns)).collect()]
    assert got == [167.0, None]


def test_weighted_score_missing_column_is_an_error(spark):
    df = _sample_frame(spark, [tuple(SAMPLE.values())]).drop("Hits")
    with pytest.raises(ValueError):
        weighted_score(V2, df.columns)


def test_truncated_legacy_score(spark):
    df = _sample_frame(spark, [tuple(SAMPLE.values())])
    assert df.select(weighted_score(LEGACY, df.columns, truncate=True)).first()[0] == 110.0
    neg = spark.createDataFrame([(-3.7,)], "Goals double")
    assert neg.select(weighted_score({"Goals": Decimal(2)}, ["Goals"], truncate=True)).first()[0] == -6.0


def _situ_row(pid, season, name, situation, loaded, goals=1.0, shots=10.0, hits=5.0, games=50):
    metrics = {m: 0.0 for m in METRICS}
    metrics.update({"I_F_goals": goals, "I_F_shotsOnGoal": shots, "I_F_hits": hits})
    return (pid, season, name, "AAA", "C", situation, games, *[metrics[m] for m in METRICS],
            f"situational_{season}.csv", loaded)


T0 = datetime.datetime(2020, 7, 1)
T1 = datetime.datetime(2020, 9, 1)


def test_pivot_missing_situation_gives_nulls_and_latest_delivery_wins(spark):
    rows = [_situ_row(1, 2019, "Ann Example", "all", T0, goals=3.0),
            _situ_row(1, 2019, "Ann Example", "5on5", T0),
            _situ_row(1, 2019, "Ann Example", "all", T1, goals=4.0),  # later correction
            _situ_row(1, 2019, "Ann Example", "all", T1, goals=4.0),  # exact repeat
            _situ_row(1, 2019, "Ann Example", "4on4", T1)]            # invalid situation
    wide = pivot_latest(spark.createDataFrame(rows, SITUATIONAL_SCHEMA)).collect()
    assert len(wide) == 1
    assert wide[0]["all_I_F_goals"] == 4.0
    assert wide[0]["5on5_I_F_goals"] is None and wide[0]["4on5_I_F_goals"] is None


def test_pivot_fails_on_doubly_filled_cell(spark):
    rows = [_situ_row(1, 2019, "Ann Example", "all", T0, goals=3.0),
            _situ_row(1, 2019, "Ann Example", "all", T0, goals=5.0)]
    with pytest.raises(Exception, match="filled twice"):
        pivot_latest(spark.createDataFrame(rows, SITUATIONAL_SCHEMA)).collect()


def _box_lines(spark, lines, file_name="boxscore2019-00.csv"):
    rows = [(file_name, 1, "Banner line,,,\r"), (file_name, 2, "Player Name,Team,Pos,Games,G,A\r")]
    rows += [(file_name, i + 3, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, BOXSCORE_RAW_SCHEMA)


def test_box_lines_parse_quotes_blanks_and_rejections(spark):
    lines = [
        '"Vance, Jr. ""Vee""",AAA,C,50,7,10,17,,30,67,1,0,2,0,0,32,17\r',  # quoted name, blank +/-
        "Bo Sample,BBB,LW,40,1,2,3,-1,4,20,0,0,0,0,0,10,5",                 # no carriage return
        "Cut Short,BBB,LW,40,1,2",                                          # cut short
        "Bad Number,BBB,LW,4x,1,2,3,-1,4,20,0,0,0,0,0,10,5",                # not an integer
        "",                                                                  # last empty line
    ]
    df = _box_lines(spark, lines)
    parsed = {r["line_no"]: r for r in parse_boxscore(df).collect()}
    assert set(parsed) == {3, 4}
    assert parsed[3]["player_name"] == 'Vance, Jr. "Vee"' and parsed[3]["plus_minus"] is None
    assert parsed[3]["season"] == 2019 and parsed[3]["blk"] == 17
    assert parsed[4]["plus_minus"] == -1 and parsed[4]["team"] == "BBB"
    rejected = {r["line_no"]: r["reason"] for r in rejected_lines(df).collect()}
    assert rejected == {5: "field_count", 6: "not_integer"}


def test_fingerprint_link_separates_namesakes(spark):
    situ = [_situ_row(1, 2019, "Sam Twin", "all", T0, shots=50.0, hits=20.0),
            _situ_row(2, 2019, "Sam Twin", "all", T0, shots=80.0, hits=20.0),
            _situ_row(3, 2019, "Lee Off", "all", T0, shots=30.0, hits=10.0)]
    box = _box_lines(spark, [
        "Sam Twin,AAA,C,50,1,2,3,0,4,50,0,0,0,0,0,20,5",
        "Sam Twin,AAA,C,50,1,2,3,0,4,80,0,0,0,0,0,20,5",
        "Lee Off,AAA,C,50,1,2,3,0,4,30,0,0,0,0,0,11,5",      # one hit apart: no link
        "Sam Twin,AAA,C,50,1,2,3,0,4,50,0,0,0,0,0,20,5",     # exact repeat counted once
    ])
    pairs = fingerprint_pairs(pivot_latest(spark.createDataFrame(situ, SITUATIONAL_SCHEMA)),
                              box_link_side(parse_boxscore(box)))
    got = sorted((r["playerId"], r["line_no"]) for r in pairs.collect())
    assert got == [(1, 3), (2, 4)]


def test_validation_writes_clean_feed_and_quarantine(spark, tmp_path):
    from rinkcast.plans.feeds import write_validated_feed

    bad_games = list(_situ_row(2, 2019, "Bad Games", "all", T0))
    bad_games[6] = 0
    wrong_season = list(_situ_row(3, 2019, "Wrong File", "all", T0))
    wrong_season[-2] = "situational_2018.csv"
    negative = list(_situ_row(4, 2019, "Negative", "all", T0, goals=-1.0))
    rows = [_situ_row(1, 2019, "Good Row", "all", T0), _situ_row(1, 2019, "Good Row", "5on5", T0),
            _situ_row(1, 2019, "Good Row", "4on4", T0), tuple(bad_games), tuple(wrong_season),
            tuple(negative), _situ_row(5, 2019, "No Subtotal", "5on5", T0)]
    feed = spark.createDataFrame(rows, SITUATIONAL_SCHEMA)
    clean, quarantine = write_validated_feed(spark, feed, str(tmp_path / "validated"))
    reasons = {r["playerId"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {1: "bad_situation", 2: "bad_games", 3: "season_mismatch", 4: "negative_metric",
                       5: "missing_all"}
    assert sorted(r["situation"] for r in clean.collect()) == ["5on5", "all"]
    assert clean.count() + quarantine.count() == feed.count()
