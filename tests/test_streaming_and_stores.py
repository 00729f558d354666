"""Restartable streams, the delivery upsert and CSV round trips on made-up rows."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from rinkcast.plans.predictions import read_ranking_csv, write_ranking_csv
from rinkcast.presets import BOXSCORE_RAW_SCHEMA, METRICS, SITUATIONAL_SCHEMA
from rinkcast.streaming.ingest import (SeasonTable, read_boxscore_ingest, run_boxscore_stream)


def _write_box_files(spark, folder, n_files=3):
    for f in range(n_files):
        name = f"boxscore2019-{f:02d}.csv"
        rows = [(name, 1, "Banner,,\r"), (name, 2, "Player Name,Team\r"),
                (name, 3, f"Made Up{f},AAA,C,10,1,2,3,0,4,5,0,0,0,0,0,6,7\r"),
                (name, 4, "short,line")]
        spark.createDataFrame(rows, BOXSCORE_RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{f}"))


def test_box_stream_restarts_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = os.path.join(base, "src"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    _write_box_files(spark, src, 2)
    run_boxscore_stream(spark, os.path.join(src, "part*"), out, ckpt)
    _write_box_files(spark, src, 3)       # a restart sees one new file and two rewritten ones
    run_boxscore_stream(spark, os.path.join(src, "part*"), out, ckpt)
    rows = read_boxscore_ingest(spark, out).collect()
    assert sorted(r["player_name"] for r in rows) == ["Made Up0", "Made Up1", "Made Up2"]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine", "batch=*")).collect()
    assert sorted((r["file_name"], r["reason"]) for r in quarantine) == [
        (f"boxscore2019-{f:02d}.csv", "field_count") for f in range(3)]


def _situ(pid, season, loaded, goals, situation="all"):
    metrics = [goals if m == "I_F_goals" else 0.0 for m in METRICS]
    return (pid, season, "Made Up", "AAA", "C", situation, 10, *metrics, f"situational_{season}.csv", loaded)


def test_upsert_applies_deliveries_in_order_and_is_idempotent(spark):
    t0, t1, t2 = (datetime.datetime(2020, m, 1) for m in (1, 2, 3))
    feed = spark.createDataFrame([
        _situ(1, 2019, t0, 1.0), _situ(1, 2019, t0, 0.0, "5on5"),
        _situ(1, 2019, t1, 2.0),                                  # replaces the whole player-season
        _situ(2, 2019, t0, 5.0), _situ(2, 2019, t2, 6.0), _situ(2, 2019, t2, 6.0),
        _situ(2, 2019, t2, 1.0, "4on4"),
    ], SITUATIONAL_SCHEMA)
    one_by_one = SeasonTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    for t in (t0, t1, t2):
        assert one_by_one.commit(feed.filter(F.col("loaded_at") == t))
    a = one_by_one.current()
    grouped = SeasonTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    assert grouped.commit(feed)
    b = grouped.current()
    rows = sorted((r["playerId"], r["situation"], r["I_F_goals"]) for r in a.collect())
    assert rows == [(1, "all", 2.0), (2, "all", 6.0)]
    assert sorted((r["playerId"], r["situation"], r["I_F_goals"]) for r in b.collect()) == rows
    assert not one_by_one.commit(feed.filter(F.col("loaded_at") == t0))                      # applying again changes nothing
    assert sorted((r["playerId"], r["I_F_goals"]) for r in one_by_one.current().collect()) == [(1, 2.0), (2, 6.0)]


def test_ranking_csv_round_trip_keeps_text_and_doubles(spark):
    names = ['Comma, Name', 'Quote "Q" Name', "Åccent Ñame", "Trailing  ", " Leading"]
    rows = [(7, i + 1, 100 + i, n, 1.0 / (i + 3)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "run_id long, rank int, playerId long, name string, prediction double")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "ranking")
    write_ranking_csv(df, out)
    back = read_ranking_csv(spark, out).select("run_id", "rank", "playerId", "name", "prediction")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    files = sorted(f for f in os.listdir(os.path.join(out, "run_id=7")) if f.endswith(".csv"))
    with open(os.path.join(out, "run_id=7", files[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("rank,playerId,name,prediction")
