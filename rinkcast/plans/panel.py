"""The season panel and the jobs that read it.

The panel holds one row per fingerprint-linked player-season: identity
columns from the situational feed (team recoded to current codes), the twelve
scoring statistics and the preset-v2 fantasy points.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkcast.functions.columns import recode
from rinkcast.functions.labels import display_label as label_of
from rinkcast.operators.deliveries import situational_rejections
from rinkcast.operators.encoding import encode, fit_codes
from rinkcast.operators.link import box_link_side, fingerprint_pairs
from rinkcast.operators.pivot import pivot_latest
from rinkcast.operators.ranking import rank_rows
from rinkcast.operators.windows import unique_rows
from rinkcast.plans.feeds import (read_boxscore_feed, scored_pairs, season_panel_by_name,
                                  weights_table)
from rinkcast.functions.scoring import preset_weights, weighted_score
from rinkcast.presets import PANEL_STATISTIC_SOURCES, TEAM_ALIASES
from rinkcast.session import reliable_checkpoint, scratch_path
from rinkcast.sources.boxscore import read_boxscore_lines, rejected_lines
from rinkcast.sources.situational import read_situational

PANEL_COLUMNS = ["playerId", "season", "name", "team", "position", "games_played", "Goals",
                 "Assists", "Plus_Minus", "PIM", "PP_Goals", "PP_Assists", "SH_Goals",
                 "SH_Assists", "Faceoffs_Won", "Faceoffs_Lost", "Hits", "Blocked_Shots",
                 "Fantasy_Points"]
STATISTICS = PANEL_COLUMNS[6:18]


def panel_from_scored(scored: DataFrame) -> DataFrame:
    return scored.withColumn("team", recode("team", TEAM_ALIASES)).select(*PANEL_COLUMNS)


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season panel as a lazy plan (no intermediate writes)."""
    return panel_from_scored(scored_pairs(spark, tables_dir))


def write_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write failing rows of both feeds, with their reason, to ``out_dir``/situational and ``out_dir``/boxscore."""
    (situational_rejections(read_situational(spark, tables_dir)).filter(F.col("reason").isNotNull())
     .write.parquet(os.path.join(out_dir, "situational")))
    rejected_lines(read_boxscore_lines(spark, tables_dir)).write.parquet(os.path.join(out_dir, "boxscore"))


def write_season_panel(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> str:
    """Report failing feed rows, build the wide panel and write it partitioned by season.

    Validation is a report beside the panel: failing rows go to a quarantine
    table with their reason, and a latest delivery with such rows stays the
    latest, so figures it corrected never return. Returns the wide panel's path.
    """
    write_quarantine(spark, tables_dir, quarantine_dir or scratch_path(spark, "quarantine"))
    feed = read_situational(spark, tables_dir)
    box = box_link_side(read_boxscore_feed(spark, tables_dir))
    pairs = fingerprint_pairs(pivot_latest(feed), box)
    named = pairs.withColumns({s: F.col(src) for s, src in PANEL_STATISTIC_SOURCES.items() if s != src})
    weights = preset_weights(weights_table(spark, tables_dir), "v2")
    wide = (named.withColumn("Fantasy_Points", weighted_score(weights, named.columns))
            .withColumn("team", recode("team", TEAM_ALIASES)))
    out = scratch_path(spark, "season-panel-wide")
    wide.write.mode("overwrite").partitionBy("season").parquet(out)
    return out


def season_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the season panel from both raw feeds; return its panel columns."""
    wide_dir = write_season_panel(spark, tables_dir)
    return spark.read.parquet(wide_dir).select(*PANEL_COLUMNS)


def unique_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of player-seasons that have exactly one panel row."""
    return unique_rows(build_panel(spark, tables_dir), ["playerId", "season"])


def display_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """name_team_season_position of every panel row ('nan' for a missing part)."""
    panel = build_panel(spark, tables_dir)
    return panel.select("playerId", "season",
                        label_of("name", "team", "season", "position").alias("label"))


def identity_table(panel: DataFrame) -> DataFrame:
    """Each player's most recent panel row, labelled; ties by name, team, position.

    An aggregation (``min_by`` over a sort key), so partial aggregation bounds
    the work per player however many rows a player has.
    """
    key = F.struct(
        (-F.col("season")).alias("s"),
        F.col("name").isNull().alias("n0"), F.col("name").alias("n"),
        F.col("team").isNull().alias("t0"), F.col("team").alias("t"),
        F.col("position").isNull().alias("p0"), F.col("position").alias("p"))
    label = label_of("name", "team", "season", "position")
    return panel.groupBy("playerId").agg(F.min_by(label, key).alias("name"))


def latest_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity table of the forecast: playerId and its latest display label."""
    return identity_table(build_panel(spark, tables_dir))


def team_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose (recoded) team differs between consecutive seasons."""
    panel = unique_panel(spark, tables_dir).select("playerId", "season", "team")
    before = panel.select("playerId", (F.col("season") + 1).alias("season"),
                          F.col("team").alias("team_before"))
    after = panel.select("playerId", "season", F.col("team").alias("team_after"))
    return (before.join(after, ["playerId", "season"], "inner")
            .filter(F.col("team_before").isNotNull() & F.col("team_after").isNotNull()
                    & (F.col("team_before") != F.col("team_after")))
            .select("playerId", "season", "team_before", "team_after"))


def season_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every panel row within its season by fantasy points (ties share)."""
    panel = build_panel(spark, tables_dir).select("playerId", "season", "Fantasy_Points")
    scored = panel.filter(F.col("Fantasy_Points").isNotNull())
    ranked = rank_rows(scored, ["season"], [("Fantasy_Points", True)], "rank", "rank")
    unscored = (panel.filter(F.col("Fantasy_Points").isNull())
                .withColumn("rank", F.lit(None).cast("long")))
    counts = scored.groupBy("season").agg(F.count(F.lit(1)).alias("n_ranked"))
    rows = ranked.unionByName(unscored)
    # One row per season, so broadcasting the counts is bounded.
    return (rows.join(F.broadcast(counts), "season", "left")
            .select("playerId", "season", "Fantasy_Points", "rank",
                    F.coalesce("n_ranked", F.lit(0)).cast("long").alias("n_ranked")))


DECILES = [i / 10 for i in range(1, 10)]


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of fantasy points per season (mergeable sketches)."""
    panel = build_panel(spark, tables_dir).filter(F.col("Fantasy_Points").isNotNull())
    q = panel.groupBy("season").agg(
        F.percentile_approx("Fantasy_Points", DECILES, 10000).alias("_v"))
    return q.select("season", F.posexplode("_v").alias("_i", "value")).select(
        "season", ((F.col("_i") + 1) / F.lit(10.0)).alias("q"), "value")


def latest_season_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-scoring panel rows of the latest season."""
    panel = build_panel(spark, tables_dir)
    latest = panel.agg(F.max("season").alias("_L"))
    rows = (panel.join(F.broadcast(latest), F.col("season") == F.col("_L"))
            .filter(F.col("Fantasy_Points").isNotNull()))
    order = [F.col("Fantasy_Points").desc(), F.col("playerId").asc_nulls_last(),
             F.col("name").asc_nulls_last(), F.col("team").asc_nulls_last()]
    # A distributed top-k (TakeOrderedAndProject); numbering the five rows is bounded work.
    top = rows.orderBy(*order).limit(5)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "playerId", "name", "team",
                         "Fantasy_Points")


def panel_partition_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the panel partitioned by season; read back only the latest season's partition."""
    out = scratch_path(spark, "season-panel")
    build_panel(spark, tables_dir).write.mode("overwrite").partitionBy("season").parquet(out)
    stored = spark.read.parquet(out)
    latest = stored.agg(F.max("season")).collect()[0][0]
    return stored.filter(F.col("season") == F.lit(latest)).select(*PANEL_COLUMNS)


def fill_and_order(df: DataFrame) -> DataFrame:
    """NULL numbers become 0 (text keeps NULL); columns in code-point order of name."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short",
                                            "byte", "decimal")]
    filled = df.fillna(0, subset=numeric)
    return filled.select(*sorted(df.columns))


def fill_and_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel with numeric NULLs filled with 0 and columns in name order."""
    return fill_and_order(build_panel(spark, tables_dir))


def ordinal_encode_frame(df: DataFrame, masked: tuple[str, ...] = ("Name",)) -> DataFrame:
    """Replace every column by its dense code (NULL -> -1); masked columns become 0."""
    columns = [c for c in df.columns if c not in masked]
    stored = reliable_checkpoint(df)
    coded = encode(stored, fit_codes(stored, columns), columns)
    return coded.select(*[F.lit(0).cast("long").alias(c) if c in masked else F.col("codes")[c].alias(c)
                          for c in df.columns])


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-keyed panel with every column replaced by its 0-based dense code."""
    return ordinal_encode_frame(season_panel_by_name(spark, tables_dir))


def player_season_trend(spark: SparkSession, tables_dir: str, seasons: int = 3) -> DataFrame:
    """Least-squares slope of fantasy points per season over the panel's last ``seasons`` seasons.

    Players need a panel row with a score in each of those seasons; the slope is
    a mergeable aggregate, so a player's rows are combined map-side.
    """
    unique = unique_rows(build_panel(spark, tables_dir), ["playerId", "season"])
    latest = unique.agg(F.max("season").alias("_L"))
    recent = (unique.join(F.broadcast(latest), F.col("season") > F.col("_L") - seasons)
              .filter(F.col("Fantasy_Points").isNotNull()))
    return (recent.groupBy("playerId")
            .agg(F.count(F.lit(1)).alias("n_seasons"),
                 F.regr_slope(F.col("Fantasy_Points"), F.col("season").cast("double")).alias("slope"))
            .filter(F.col("n_seasons") == seasons))
