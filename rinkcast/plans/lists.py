"""Jobs over ranked player lists: reading, parsing and comparing with our own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.columns import recode, strip_ws
from rinkcast.functions.parsing import ranked_entry_parts
from rinkcast.operators.ranking import rank_rows
from rinkcast.plans.panel import unique_panel
from rinkcast.plans.predictions import ensemble_average, manifest
from rinkcast.presets import TEAM_ALIASES
from rinkcast.session import scratch_path
from rinkcast.sources.ranked_lists import list_entries, read_list_files, read_ranked_lines, write_list_files


def read_ranked_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list as one row per non-blank entry with its position."""
    return list_entries(read_ranked_lines(spark, tables_dir))


def ranked_list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list delivered as a text file and read back from the files alone."""
    folder = scratch_path(spark, "ranked-lists")
    write_list_files(read_ranked_lines(spark, tables_dir), folder)
    return list_entries(read_list_files(spark, folder))


def parse_entries(entries: DataFrame, strict: bool = False) -> DataFrame:
    parts = ranked_entry_parts("value", strict)
    return entries.select("list_id", "source", "edition", "position",
                          *[c.alias(n) for n, c in parts.items()])


def parse_ranked_entry(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Rank, name, team, position and position rank of outside-list entries."""
    outside = read_ranked_lists(spark, tables_dir).filter(F.col("source") == "outside")
    return parse_entries(outside, strict).select("list_id", "position", "list_rank", "player_name",
                                                 "team", "pos", "pos_rank")


def own_side(entries: DataFrame) -> DataFrame:
    """Own lists split at the last '-' into name and team, renumbered from 1."""
    own = entries.filter(F.col("source") == "own")
    name = strip_ws(F.regexp_extract("value", r"^(.*)-([^-]*)$", 1))
    team = strip_ws(F.regexp_extract("value", r"^(.*)-([^-]*)$", 2))
    split = (own.filter(F.col("value").contains("-"))
             .withColumn("name", name).withColumn("team", team)
             .filter((F.col("name") != "") & (F.col("team") != "")))
    ranked = rank_rows(split, ["list_id"], [("position", False)], "own_rank")
    return ranked.select("edition", "name", recode(F.upper("team"), TEAM_ALIASES).alias("team"),
                         F.col("list_id").alias("own_list_id"),
                         F.col("own_rank").cast("int").alias("own_rank"))


def outside_side(entries: DataFrame) -> DataFrame:
    parsed = parse_entries(entries.filter(F.col("source") == "outside"), strict=False)
    return parsed.filter(F.col("list_rank").isNotNull()).select(
        "edition", F.col("player_name").alias("name"),
        recode(F.upper("team"), TEAM_ALIASES).alias("team"),
        F.col("list_id").alias("outside_list_id"), F.col("list_rank").alias("outside_rank"))


def compare_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own lists beside outside lists of the same edition, matched on name and team."""
    entries = read_ranked_lists(spark, tables_dir)
    own = own_side(entries).alias("o")
    out = outside_side(entries).alias("x")
    cond = ((F.col("o.edition") == F.col("x.edition")) & (F.col("o.name") == F.col("x.name"))
            & (F.col("o.team") == F.col("x.team")))
    joined = own.join(out, cond, "full_outer")
    return joined.select(
        F.coalesce("o.edition", "x.edition").alias("edition"),
        F.coalesce("o.name", "x.name").alias("name"),
        F.coalesce("o.team", "x.team").alias("team"),
        "own_list_id", "own_rank", "outside_list_id", "outside_rank",
        (F.col("outside_rank") - F.col("own_rank")).alias("rank_gap"))


def ranking_gap_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per edition, the ``k`` players our list rates most above the outside list."""
    rows = compare_rankings(spark, tables_dir).filter(F.col("rank_gap").isNotNull())
    order = [("rank_gap", True), ("own_rank", False), ("name", False), ("team", False),
             ("own_list_id", False), ("outside_list_id", False)]
    ranked = rank_rows(rows, ["edition"], order, "pos")
    return ranked.filter(F.col("pos") <= k).select(
        "edition", F.col("pos").cast("int").alias("pos"), "name", "team", "own_rank",
        "outside_rank", "rank_gap")


def draft_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's forecast for the draft table: position rank, last season's score, the outside list's rank.

    Player, team and position come from the forecast's label
    ``name_team_season_position``, split at its last three underscores.
    """
    parts = F.split("name", "_")
    n = F.size(parts)
    labelled = F.when(n >= 4, F.struct(
        F.array_join(F.slice(parts, 1, F.greatest(n - 3, F.lit(0))), "_").alias("player"),
        recode(F.get(parts, n - 3), TEAM_ALIASES).alias("team"), F.get(parts, n - 1).alias("position")))
    targets = manifest(spark, tables_dir).select("run_id", "target_season").distinct()
    forecast = (ensemble_average(spark, tables_dir).withColumn("_label", labelled)
                .select("run_id", "playerId", "_label.*", "prediction", "rank").join(targets, "run_id", "left"))
    placed = rank_rows(forecast, ["run_id", "position"], [("rank", False)], "position_rank")
    last = unique_panel(spark, tables_dir).select(
        "playerId", (F.col("season") + 1).alias("target_season"), F.col("Fantasy_Points").alias("last_score"))
    outside = (outside_side(read_ranked_lists(spark, tables_dir))
               .groupBy(F.col("edition").alias("target_season"), F.col("name").alias("player"), "team")
               .agg(F.min("outside_rank").alias("outside_rank")))
    return (placed.join(last, ["playerId", "target_season"], "left")
            .join(outside, ["target_season", "player", "team"], "left")
            .select("run_id", "playerId", "player", "team", "position", "prediction", "rank",
                    F.col("position_rank").cast("int").alias("position_rank"), "last_score", "outside_rank",
                    (F.col("outside_rank") - F.col("rank")).alias("rank_gap")))
