"""Jobs over the situational feed against the same steps in plain Python, on tables with NULLs and repeated rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from rinkcast.plans import feeds, panel
from rinkcast.presets import METRICS
from rinkcast.streaming import ingest

KEYS = ["playerId", "season", "name", "team", "position", "situation", "games_played", "source_file"]
SITUATIONS = {"all", "5on5", "5on4", "4on5", "other"}


def _plain(row, metrics, nan):
    """A row as a comparable tuple, with ``nan`` in the place of NaN metrics."""
    loaded = row["loaded_at"]
    values = (metrics[m] for m in METRICS)
    return (*[row[k] for k in KEYS], loaded and loaded.timestamp(),
            *[nan if v is not None and math.isnan(v) else v for v in values])


@pytest.fixture(scope="module")
def delivered(odd_tables):
    rows = pq.read_table(f"{odd_tables}/skater_situations.parquet").to_pylist()
    for r in rows:
        if r["loaded_at"] and not r["loaded_at"].tzinfo:
            r["loaded_at"] = r["loaded_at"].replace(tzinfo=timezone.utc)
    return rows


def _rows(df, nan=None):
    return Counter(_plain(r, r["metrics"], nan) for r in df.collect())


def test_feed_keeps_every_row(spark, odd_tables, delivered):
    assert _rows(feeds.read_situational_feed(spark, odd_tables), "NaN") == Counter(_plain(r, r, None) for r in delivered)


def test_feed_survives_csv(spark, odd_tables, delivered):
    """Names keep their white space and letters; NaN metrics are read as NULL."""
    assert _rows(feeds.situational_csv_roundtrip(spark, odd_tables), "NaN") == Counter(_plain(r, r, None) for r in delivered)


def test_all_situation_rows(spark, odd_tables, delivered):
    expected = Counter(_plain(r, r, None) for r in delivered if r["situation"] == "all")
    assert expected and _rows(feeds.filter_all_situation(spark, odd_tables), "NaN") == expected


def test_distinct_rows(spark, odd_tables, delivered):
    expected = {_plain(r, r, "NaN") for r in delivered}
    assert len(expected) < len(delivered)
    assert _rows(feeds.distinct_rows(spark, odd_tables), "NaN") == Counter(expected)


def test_streamed_feed_has_each_valid_row_once(spark, odd_tables, delivered):
    expected = {_plain(r, r, "NaN") for r in delivered if r["situation"] in SITUATIONS}
    expected = Counter(tuple(None if v == "NaN" else v for v in r) for r in expected)
    assert _rows(ingest.stream_situational_ingest(spark, odd_tables), "NaN") == expected


def test_later_deliveries_replace_player_seasons(spark, odd_tables, delivered):
    table = {}
    for loaded in sorted({r["loaded_at"] for r in delivered}):
        batch = [r for r in delivered if r["loaded_at"] == loaded]
        for r in batch:
            table[r["playerId"], r["season"]] = set()
        for r in batch:
            if r["situation"] in SITUATIONS:
                table[r["playerId"], r["season"]].add(_plain(r, r, None))
    expected = Counter(row for rows in table.values() for row in rows)
    assert _rows(ingest.upsert_season_panel(spark, odd_tables), "NaN") == expected


def test_stacked_seasons_equal_one_pivot(spark, odd_tables):
    def cells(df):
        return Counter((r.playerId, r.season, r.name, r.team, r.position, r.games_played,
                        tuple("NaN" if v is not None and math.isnan(v) else v for _, v in sorted(r.cells.items())))
                       for r in df.collect())
    stacked = cells(feeds.union_by_name(spark, odd_tables))
    assert stacked and stacked == cells(feeds.pivot_situations(spark, odd_tables))


def test_score_deciles_are_near_their_rank(spark, sf001):
    scores: dict[int, list[float]] = {}
    for r in panel.build_panel(spark, sf001).filter("Fantasy_Points IS NOT NULL").select("season", "Fantasy_Points").collect():
        scores.setdefault(r.season, []).append(r.Fantasy_Points)
    found = panel.approx_score_quantiles(spark, sf001).collect()
    assert {(r.season, round(r.q * 10)) for r in found} == {(s, i) for s in scores for i in range(1, 10)}
    for r in found:
        of_season = scores[r.season]
        assert r.value in of_season
        below, upto = sum(v < r.value for v in of_season), sum(v <= r.value for v in of_season)
        slack = 0.01 * len(of_season) + 1
        assert below - slack <= r.q * len(of_season) <= upto + slack
