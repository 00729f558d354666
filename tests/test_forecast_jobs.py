"""Feature tables, and the jobs that train, save and apply ensemble members."""

from __future__ import annotations

import pytest
from rinkcast.operators.features import feature_names, fit_vocabulary
from rinkcast.plans import windows
from rinkcast.plans.panel import build_panel
MEMBERS = {(1, "neural_net", 0), (1, "random_forest", 0), (1, "random_forest", 1), (2, "random_forest", 0)}


def test_training_and_scoring_rows_hold_the_panels_values(spark, sf0001):
    panel = build_panel(spark, sf0001).persist()
    vocab = fit_vocabulary(panel)
    places = {k: feature_names(k, vocab) for k in (1, 2, 3)}
    seasons = {(r.playerId, r.season): r for r in panel.collect()}
    latest = max(s for _, s in seasons)
    training = windows.training_set(spark, sf0001).collect()
    assert {(r.playerId, r.horizon, r.target_season, r.label) for r in training} == {
        tuple(r) for r in windows.attach_next_label(spark, sf0001).select("playerId", "horizon", "target_season", "label").collect()}
    scoring = windows.scoring_feature_set(spark, sf0001).collect()
    assert {(r.playerId, r.horizon) for r in scoring} == {
        tuple(r) for r in windows.current_features(spark, sf0001).select("playerId", "horizon").collect()}
    for r, after in [(r, r.target_season) for r in training] + [(r, latest + 1) for r in scoring]:
        found = {places[r.horizon][p]: v for p, v in zip(r.features.places, r.features.values, strict=True) if v}
        expected = {}
        for slot in range(r.horizon):
            season, suffix = seasons[r.playerId, after - r.horizon + slot], f"_{slot}" if slot else ""
            expected |= {c + suffix: season[c] for c in ("games_played", "Goals", "Blocked_Shots") if season[c]}
            expected |= {f"{c}_{season[c]}{suffix}": 1.0 for c in ("team", "position") if season[c]}
        assert {n: found.get(n) for n in expected} == expected
        assert sum(n.startswith(("team_", "position_")) for n in found) == sum(n.startswith(("team_", "position_")) for n in expected)
    sizes = {(r.horizon, r.n_features) for r in windows.split_features_label(spark, sf0001).select("horizon", "n_features").distinct().collect()}
    assert sizes <= {(k, len(names)) for k, names in places.items()} and sizes


def test_indicator_columns_name_each_rows_team_and_position(spark, sf0001):
    panel = build_panel(spark, sf0001)
    teams = {(r.playerId, r.season, r.team, r.position) for r in panel.collect()}
    found = set()
    for r in windows.one_hot_encode(spark, sf0001).collect():
        row = r.asDict()
        one = {c: [k.removeprefix(c + "_") for k, v in row.items() if k.startswith(c + "_") and v == 1] for c in ("team", "position")}
        assert "name" not in row and all(len(v) <= 1 for v in one.values())
        found.add((r.playerId, r.season, *[v[0] if v else None for v in one.values()]))
    assert found == teams
