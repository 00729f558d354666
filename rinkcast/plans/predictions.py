"""Jobs over a training run's manifest and its members' prediction rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkcast.functions.statistics import correlation
from rinkcast.operators.ensemble import (MEMBER_KEY, average_all, average_present,
                                         complete_members, member_predictions_of, sum_per_player)
from rinkcast.operators.ranking import rank_rows
from rinkcast.operators.windows import unique_rows
from rinkcast.plans.panel import build_panel, identity_table
from rinkcast.presets import MEMBER_PREDICTIONS_SCHEMA
from rinkcast.session import scratch_path
from rinkcast.sources.tables import is_stored, read_table

BY_PREDICTION = [("prediction", True), ("playerId", False)]


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ensemble_members")


def raw_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member_predictions")


def members_and_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    members = complete_members(manifest(spark, tables_dir))
    return members, member_predictions_of(raw_predictions(spark, tables_dir), members)


def sum_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All complete members' predictions of a run summed per player."""
    _, rows = members_and_rows(spark, tables_dir)
    return sum_per_player(rows).select("run_id", "playerId", "name", "prediction_sum", "n_predicted")


def _averaged(spark: SparkSession, tables_dir: str, divisor: str) -> DataFrame:
    members, rows = members_and_rows(spark, tables_dir)
    sums = sum_per_player(rows)
    avg = average_all(sums, members) if divisor == "all" else average_present(sums)
    ranked = rank_rows(avg, ["run_id"], BY_PREDICTION, "rank")
    return ranked.select("run_id", "playerId", "name", "prediction", "n_members",
                         F.col("rank").cast("int").alias("rank"))


def ensemble_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and player: summed predictions over all complete members, ranked."""
    return _averaged(spark, tables_dir, "all")


def ensemble_average_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and player: mean over the members that predicted the player, ranked."""
    return _averaged(spark, tables_dir, "present")


def attach_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averaged predictions labelled with the panel identity and re-ranked per run."""
    avg = ensemble_average(spark, tables_dir).drop("name", "rank", "n_members")
    identity = identity_table(build_panel(spark, tables_dir))
    labelled = avg.join(identity, "playerId", "inner")
    ranked = rank_rows(labelled, ["run_id"], BY_PREDICTION, "rank")
    return ranked.select("run_id", "playerId", "name", "prediction",
                         F.col("rank").cast("int").alias("rank"))


def rank_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete member's predictions ranked, highest first, NULLs last."""
    _, rows = members_and_rows(spark, tables_dir)
    ranked = rank_rows(rows, MEMBER_KEY, BY_PREDICTION, "rank")
    return ranked.select(*MEMBER_KEY, "playerId", "prediction", F.col("rank").cast("int").alias("rank"))


def top_k_predictions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The first ``k`` players of each run's averaged ranking.

    The limit on the row number reaches below the shuffle: every task passes on
    at most ``k`` rows of a run, so no run is sorted whole.
    """
    members, rows = members_and_rows(spark, tables_dir)
    best_first = Window.partitionBy("run_id").orderBy(F.col("prediction").desc_nulls_last(), "playerId")
    top = (average_all(sum_per_player(rows), members).withColumn("rank", F.row_number().over(best_first))
           .filter(F.col("rank") <= k))
    return top.select("run_id", "rank", "playerId", "name", "prediction")


def horizon_family_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, horizon and family: sum over the group's members / its member count, ranked."""
    members, rows = members_and_rows(spark, tables_dir)
    group = ["run_id", "horizon", "family"]
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    sums = rows.groupBy(*group, "playerId").agg(F.coalesce(F.sum("prediction"), F.lit(0.0)).alias("_s"))
    avg = sums.join(sizes, group, "inner").withColumn("prediction", F.col("_s") / F.col("_n"))
    ranked = rank_rows(avg, group, BY_PREDICTION, "rank")
    return ranked.select(*group, "playerId", "prediction", F.col("rank").cast("int").alias("rank"))


def orphan_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction rows of members that did not complete, which no average may use."""
    preds = raw_predictions(spark, tables_dir).dropDuplicates()
    complete = complete_members(manifest(spark, tables_dir)).select(*MEMBER_KEY)
    orphans = preds.join(complete, MEMBER_KEY, "left_anti")
    counts = orphans.groupBy(*MEMBER_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    status = manifest(spark, tables_dir).groupBy(*MEMBER_KEY).agg(F.min("status").alias("status"))
    return counts.join(status, MEMBER_KEY, "left").select(*MEMBER_KEY, "status", "n_rows")


def read_member_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players predicted (and NULL predictions) per complete member, from the manifest."""
    members, rows = members_and_rows(spark, tables_dir)
    store = write_prediction_store(spark, rows, scratch_path(spark, "prediction-store"))
    per_member = store.groupBy(*MEMBER_KEY).agg(
        F.count_distinct("playerId").alias("n_players"),
        F.count_distinct(F.when(F.col("prediction").isNull(), F.col("playerId"))).alias("n_null"))
    return (members.select(*MEMBER_KEY).join(per_member, MEMBER_KEY, "left")
            .select(*MEMBER_KEY, F.coalesce("n_players", F.lit(0)).cast("long").alias("n_players"),
                    F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null")))


# A rewrite takes the place of the revision so many before it.
KEPT_REVISIONS = 3
STORE_SCHEMA = T.StructType(
    [f for f in MEMBER_PREDICTIONS_SCHEMA.fields if f.name not in ("run_id", "horizon", "family", "member")]
    + [T.StructField("revision", T.IntegerType()), T.StructField("run_id", T.LongType()), T.StructField("slot", T.IntegerType()),
       T.StructField("horizon", T.IntegerType()), T.StructField("family", T.StringType()), T.StructField("member", T.IntegerType())])


def _store_revisions(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_dir)


def write_prediction_store(spark: SparkSession, rows: DataFrame, store_dir: str) -> DataFrame:
    """Write predictions, one store per run partitioned by horizon, family and member.

    All runs are written in one job, each as a new revision of its store.
    Readers take a run's newest revision, so rewriting a run replaces it whole
    and other runs stay. A run has ``KEPT_REVISIONS`` places for revisions, used in
    turn: a reader that started before a rewrite still finds its files, and the
    store does not grow. Returns the store read back.
    """
    newest = (_store_revisions(spark, store_dir).agg(F.max("revision")).first()[0]
              if is_stored(spark, store_dir) else None)
    revision = (newest or 0) + 1
    (rows.withColumns({"revision": F.lit(revision), "slot": F.lit(revision % KEPT_REVISIONS)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "slot", "horizon", "family", "member").parquet(store_dir))
    return read_prediction_store(spark, store_dir)


def read_prediction_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The newest revision of every run, partition columns typed by a declared schema."""
    stored = _store_revisions(spark, store_dir)
    newest = stored.groupBy("run_id").agg(F.max("revision").alias("revision"))
    return (stored.join(newest, ["run_id", "revision"], "left_semi")
            .select("run_id", "horizon", "family", "member", "playerId", "name", "prediction"))


def write_member_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete members' predictions written to per-run stores and read back."""
    _, rows = members_and_rows(spark, tables_dir)
    return write_prediction_store(spark, rows, scratch_path(spark, "prediction-store"))


RANKING_CSV_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("playerId", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
])

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""'}


def write_ranking_csv(ranking: DataFrame, out_dir: str) -> None:
    """One headed CSV output per run (``run_id=<id>``), rows in rank order across its files."""
    (ranking.select("rank", "playerId", "name", "prediction", "run_id")
     .repartitionByRange("run_id", "rank").sortWithinPartitions("run_id", "rank")
     .write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("run_id").csv(out_dir))


def read_ranking_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(RANKING_CSV_SCHEMA).options(**CSV_OPTIONS).csv(out_dir)


def ranking_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's final ranking written as headed CSV in rank order, then read back."""
    out = scratch_path(spark, "final-ranking")
    write_ranking_csv(ensemble_average(spark, tables_dir), out)
    return read_ranking_csv(spark, out).select("run_id", "rank", "playerId", "name", "prediction")


def rank_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted versus actual rank of each player for runs that predicted a past season."""
    avg = ensemble_average(spark, tables_dir).filter(F.col("prediction").isNotNull())
    targets = manifest(spark, tables_dir).select("run_id", "target_season").distinct()
    panel = unique_rows(build_panel(spark, tables_dir), ["playerId", "season"])
    actual = panel.filter(F.col("Fantasy_Points").isNotNull()).select(
        "playerId", F.col("season").alias("target_season"), F.col("Fantasy_Points").alias("actual"))
    rows = (avg.select("run_id", "playerId", "prediction").join(targets, "run_id", "inner")
            .join(actual, ["playerId", "target_season"], "inner"))
    rows = rank_rows(rows, ["run_id"], [("prediction", True)], "predicted_rank", "rank")
    rows = rank_rows(rows, ["run_id"], [("actual", True)], "actual_rank", "rank")
    return rows.select("run_id", "playerId", "prediction", "actual", "predicted_rank", "actual_rank",
                       (F.col("predicted_rank") - F.col("actual_rank")).alias("rank_gap"))


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backtested run: players, error of the averaged forecast, rank agreement."""
    bt = rank_backtest(spark, tables_dir)
    agg = bt.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
        correlation("predicted_rank", "actual_rank").alias("rank_corr"),
        F.avg(F.abs(F.col("rank_gap"))).alias("mean_abs_rank_gap"))
    return agg.select("run_id", "n_players", "mae", "rank_corr", "mean_abs_rank_gap")


def ensemble_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the complete members' predictions per run and player."""
    _, rows = members_and_rows(spark, tables_dir)
    return rows.groupBy("run_id", "playerId").agg(
        F.count("prediction").alias("n_predicted"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.stddev_pop("prediction").alias("stddev_prediction"))


def draft_tiers(spark: SparkSession, tables_dir: str, tiers: int = 10) -> DataFrame:
    """Per run, each player's draft tier (1 = best) from approximate quantiles of the forecast.

    Quantile boundaries come from a mergeable sketch per run (one small row per
    run); a player's tier is 1 plus the number of boundaries above its
    averaged prediction, so tiers follow the ranking and hold about equal shares.
    """
    avg = ensemble_average(spark, tables_dir)
    qs = [i / tiers for i in range(1, tiers)]
    bounds = avg.groupBy("run_id").agg(F.percentile_approx("prediction", qs, 10000).alias("_b"))
    above = F.size(F.filter(F.col("_b"), lambda b: b > F.col("prediction")))
    return (avg.join(bounds, "run_id", "inner")
            .select("run_id", "playerId", "name", "prediction", "rank",
                    (F.lit(1) + above).cast("int").alias("tier")))
