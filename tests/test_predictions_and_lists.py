"""Ensemble averaging, ranked-list parsing and hash splits on made-up rows."""

from __future__ import annotations

import hashlib
from rinkcast.functions.parsing import ranked_entry_parts
from rinkcast.operators.ensemble import average_all, average_present, sum_per_player
from rinkcast.plans.lists import own_side
from rinkcast.sources.ranked_lists import list_entries


def test_average_divides_by_all_members_or_present_ones(spark):
    members = spark.createDataFrame([(9, 1, "neural_net", m) for m in range(4)],
                                    "run_id long, horizon int, family string, member int")
    preds = [(9, 1, "neural_net", m, 1, "p1", 100.0 + 10 * m) for m in range(4)]
    preds += [(9, 1, "neural_net", m, 3, "p3", 120.0) for m in range(3)]
    rows = spark.createDataFrame(preds, "run_id long, horizon int, family string, member int, "
                                        "playerId long, name string, prediction double")
    sums = sum_per_player(rows)
    every = {r["playerId"]: r["prediction"] for r in average_all(sums, members).collect()}
    present = {r["playerId"]: r["prediction"] for r in average_present(sums).collect()}
    assert every == {1: 115.0, 3: 90.0}
    assert present == {1: 115.0, 3: 120.0}


def test_outside_entry_parsing_strict_and_lenient(spark):
    values = ["7. Ann Lee-Ray, TB (LW2)", "8. Bo O'Day, Col (C1)", "junk"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    for strict, expected in ((True, ["Ann Lee-Ray", None, None]), (False, ["Ann Lee-Ray", "Bo O'Day", None])):
        parts = ranked_entry_parts("value", strict)
        got = [r[0] for r in df.select(parts["player_name"]).collect()]
        assert got == expected
    first = df.select(*[c.alias(n) for n, c in ranked_entry_parts("value").items()]).first()
    assert (first["list_rank"], first["team"], first["pos"], first["pos_rank"]) == (7, "TB", "LW", 2)


def test_list_reading_trims_unquotes_and_numbers(spark):
    lines = [(1, "own", 2024, 1, ""), (1, "own", 2024, 2, "  Ann Lee-Ray-TBL "), (1, "own", 2024, 3, "N/A"),
             (1, "own", 2024, 4, '"Bo ""Q"" Day-ARI"'), (1, "own", 2024, 5, "\t")]
    df = spark.createDataFrame(lines, "list_id long, source string, edition int, line_no int, entry string")
    entries = list_entries(df).orderBy("position").collect()
    assert [(r["position"], r["value"]) for r in entries] == [(1, "Ann Lee-Ray-TBL"), (2, "N/A"), (3, 'Bo "Q" Day-ARI')]
    own = {r["name"]: (r["team"], r["own_rank"]) for r in own_side(list_entries(df)).collect()}
    assert own == {"Ann Lee-Ray": ("TBL", 1), 'Bo "Q" Day': ("UTA", 2)}


def test_draft_tiers_follow_the_ranking(spark, sf001):
    from rinkcast.plans.predictions import draft_tiers

    rows = draft_tiers(spark, sf001).collect()
    assert rows and all(1 <= r["tier"] <= 10 for r in rows)
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r)
    for players in by_run.values():
        players.sort(key=lambda r: r["rank"])
        tiers = [r["tier"] for r in players]
        assert tiers == sorted(tiers)          # a better rank never gets a worse tier
        assert tiers[0] == 1
