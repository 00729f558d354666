"""Feeds and lists as delivered files, bad lines included, and what validation leaves in quarantine. All rows are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rinkcast.plans.panel import write_season_panel
from rinkcast.plans.predictions import KEPT_REVISIONS, read_prediction_store, write_prediction_store
from rinkcast.presets import METRICS, SITUATIONAL_SCHEMA
from rinkcast.sources.files import read_situational_csv, write_situational_csv
from rinkcast.sources.ranked_lists import list_entries, read_list_files, write_list_files


def test_lists_read_back_with_their_ranks(spark, tmp_path):
    lines = [(1, "own", 2020, n, e) for n, e in enumerate(["", " Ann-LAK ", '"12. Bo ""B"" Li, KVR (C3)"', '""', "N/A", "two\nlines", "a,b", "x\ry"])]
    lines += [(1, "outside", 2020, n, f"player {n}") for n in range(300)] + [(2, "own", 2021, 1, "é-KVR"), (2, "own", 2022, 1, "é-KVR")]
    table = spark.createDataFrame(lines, "list_id long, source string, edition int, line_no int, entry string").repartition(5)
    write_list_files(table, str(tmp_path / "lists"))
    files = [os.path.join(d, f) for d, _, names in os.walk(tmp_path / "lists") for f in names if f.endswith(".txt")]
    assert len(files) == 4
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")  # a list is then read by several tasks
    try:
        got = list_entries(read_list_files(spark, str(tmp_path / "lists"))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    values = {(r.list_id, r.source, r.edition, r.position): r.value for r in got}
    assert [values[1, "own", 2020, i] for i in range(1, 8)] == ["Ann-LAK", '12. Bo "B" Li, KVR (C3)', "N/A", "two", "lines", "a,b", "x\ry"]
    assert [values[1, "outside", 2020, i + 1] for i in range(300)] == [f"player {i}" for i in range(300)]
    assert values[2, "own", 2021, 1] == values[2, "own", 2022, 1] == "é-KVR" and len(values) == len(got) == 309


def test_one_bad_csv_line_is_kept_aside(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/skater_situations.parquet").limit(20).select(*SITUATIONAL_SCHEMA.names)
    write_situational_csv(feed.withColumn("season", F.lit(2010)).coalesce(1), str(tmp_path / "csv"))
    path = next(os.path.join(d, f) for d, _, names in os.walk(tmp_path / "csv") for f in names if f.endswith(".csv"))
    delivered = tmp_path / "situational_2010.csv"
    with open(path, encoding="utf-8") as file:
        delivered.write_text(file.read() + "not a number" + "," * (len(SITUATIONAL_SCHEMA) - 1) + "\nshort,line\n", encoding="utf-8")
    rows = read_situational_csv(spark, str(delivered), str(tmp_path / "bad"))
    assert rows.count() == 20 and rows.agg(F.sum("playerId")).first() == feed.agg(F.sum("playerId")).first()
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted(r.line[:10] for r in bad) == ["not a numb", "short,line"] and all(r.file.endswith(delivered.name) for r in bad)


def test_the_panel_leaves_bad_rows_of_both_feeds_in_quarantine(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/skater_situations.parquet")
    player = feed.filter("situation = 'all'").first()
    only_part = feed.filter((F.col("playerId") == player.playerId) & (F.col("situation") == "5on5")).limit(1).withColumn(
        "loaded_at", F.lit("2031-01-01").cast("timestamp"))
    feed.unionByName(only_part).write.parquet(str(tmp_path / "skater_situations.parquet"))
    lines = spark.read.parquet(f"{sf0001}/boxscore_raw.parquet")
    lines.unionByName(spark.createDataFrame([("boxscore2015-99.csv", 7, "short,line")], lines.schema)).write.parquet(str(tmp_path / "boxscore_raw.parquet"))
    spark.read.parquet(f"{sf0001}/scoring_weights.parquet").write.parquet(str(tmp_path / "scoring_weights.parquet"))
    write_season_panel(spark, str(tmp_path), str(tmp_path / "quarantine"))
    situational = spark.read.parquet(str(tmp_path / "quarantine" / "situational"))
    assert [r.reason for r in situational.filter("loaded_at > '2030-01-01'").collect()] == ["missing_all"]
    boxscore = spark.read.parquet(str(tmp_path / "quarantine" / "boxscore"))
    assert [r.reason for r in boxscore.filter("file_name = 'boxscore2015-99.csv'").collect()] == ["field_count"]


def test_validation_moves_no_metrics(spark, sf0001):
    from rinkcast.operators.deliveries import situational_rejections
    plan = situational_rejections(spark.read.parquet(f"{sf0001}/skater_situations.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and METRICS[0] in plan


def test_rewriting_a_run_keeps_a_fixed_number_of_revisions(spark, tmp_path):
    store = str(tmp_path / "store")

    def rows(runs, prediction):
        return spark.createDataFrame([(r, 1, "own", 0, 5, "Made Up", prediction) for r in runs],
                                     "run_id long, horizon int, family string, member int, playerId long, name string, prediction double")

    write_prediction_store(spark, rows([1, 2], 0.5), store)
    for i in range(10):
        before = read_prediction_store(spark, store)
        write_prediction_store(spark, rows([1], float(i)), store)
        assert before.filter("run_id = 2").count() == 1  # a reader from before the rewrite still has its files
    found = {r.run_id: r.prediction for r in read_prediction_store(spark, store).collect()}
    assert found == {1: 9.0, 2: 0.5}
    assert len([d for d in os.listdir(os.path.join(store, "run_id=1")) if d.startswith("slot=")]) == KEPT_REVISIONS
