"""Delivery handling of the situational feed: latest delivery, copies, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.columns import q
from rinkcast.presets import METRICS, SITUATIONS
from rinkcast.session import scratch_path

PLAYER_SEASON = ["playerId", "season"]
# Rows of the situational feed that agree on these columns are copies of each other.
DELIVERED_ROW = ["playerId", "season", "situation", "loaded_at"]


def _latest_per_player_season(df: DataFrame) -> DataFrame:
    """(playerId, season, _latest): a partial (map-side) aggregate, small after the shuffle."""
    return (df.groupBy(*PLAYER_SEASON).agg(F.max("loaded_at").alias("_latest"))
            .withColumnsRenamed({"playerId": "_pid", "season": "_season"}))


def latest_delivery(df: DataFrame) -> DataFrame:
    """Rows of each player-season's greatest ``loaded_at``.

    An aggregate and an equi-join rather than a window: the aggregate combines
    map-side, a hot player-season in the join can be split by AQE's skew
    handling, and a sort-merge join leaves the rows hash-partitioned by
    player-season, which the de-duplication and pivot that follow reuse.
    """
    latest = _latest_per_player_season(df)
    # Join keys are the player-season only; ``>=`` against the maximum means
    # equality but stays a join condition, so the output keeps the
    # player-season partitioning instead of one that includes loaded_at.
    cond = ((F.col("playerId") == F.col("_pid")) & (F.col("season") == F.col("_season"))
            & (F.col("loaded_at") >= F.col("_latest")))
    return df.join(latest, cond, "left_semi")


def late_rows(df: DataFrame) -> DataFrame:
    """Adds ``_is_latest``: whether the row belongs to its player-season's latest delivery."""
    latest = _latest_per_player_season(df)
    cond = (F.col("playerId") == F.col("_pid")) & (F.col("season") == F.col("_season"))
    return (df.join(latest, cond, "left")
            .withColumn("_is_latest", F.coalesce(F.col("loaded_at") == F.col("_latest"), F.lit(False)))
            .drop("_pid", "_season", "_latest"))


def situational_rejections(df: DataFrame) -> DataFrame:
    """Every input row with ``reason``: the first failed check, or NULL if accepted.

    Checks in order: 'bad_situation' (not one of the five situations),
    'bad_games' (games_played below 1), 'season_mismatch' (season differs from
    the four digits after 'situational_' in source_file), 'negative_metric'
    (any metric below zero; NaN and NULL pass) and 'missing_all' (the
    delivery holds no 'all' row for the player-season).

    Deliveries without an 'all' row are found from their keys and stored. Spark
    thus knows that they are few and joins them without moving the metrics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "deliveries-without-all")
    (df.groupBy("playerId", "season", "loaded_at").agg(F.max(F.col("situation") == "all").alias("_has_all"))
     .filter(~F.coalesce("_has_all", F.lit(False)))
     .select(*[F.col(c).alias(f"_{c}") for c in ("playerId", "season", "loaded_at")], F.lit(True).alias("_lacks_all"))
     .write.parquet(path))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("playerId", "season", "loaded_at")]
    file_season = F.regexp_extract("source_file", r"situational_([0-9]{4})", 1).try_cast("int")
    negative = F.expr(" OR ".join(f"coalesce({q(m)} < 0, false)" for m in METRICS))
    reason = (F.when(~F.coalesce(F.col("situation").isin(SITUATIONS), F.lit(False)),
                     F.lit("bad_situation"))
              .when(F.coalesce(F.col("games_played") < 1, F.lit(False)), F.lit("bad_games"))
              .when(F.coalesce(F.col("season") != file_season, F.lit(False)),
                    F.lit("season_mismatch"))
              .when(negative, F.lit("negative_metric"))
              .when(F.col("_lacks_all"), F.lit("missing_all")))
    return df.join(spark.read.parquet(path), same, "left").select(*df.columns, reason.alias("reason"))
