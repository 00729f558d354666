"""Combining ensemble members' predictions.

Only members the manifest marks complete count; retried writes make some
prediction rows repeat exactly, so a member's rows are taken once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_KEY = ["run_id", "horizon", "family", "member"]


def complete_members(manifest: DataFrame) -> DataFrame:
    """Manifest rows of complete members, one per member."""
    return manifest.filter(F.col("status") == "complete").dropDuplicates(MEMBER_KEY)


def member_predictions_of(predictions: DataFrame, members: DataFrame) -> DataFrame:
    """Prediction rows of the given members, identical rows once."""
    return (predictions.join(members.select(*MEMBER_KEY), MEMBER_KEY, "left_semi")
            .dropDuplicates())


def members_per_run(members: DataFrame) -> DataFrame:
    return members.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("_n_run_members"))


def sum_per_player(rows: DataFrame) -> DataFrame:
    """Per run and player: sum of non-NULL predictions (0 if none), members that predicted, name."""
    return rows.groupBy("run_id", "playerId").agg(
        F.coalesce(F.sum("prediction"), F.lit(0.0)).alias("prediction_sum"),
        F.count("prediction").cast("int").alias("n_predicted"),
        F.min("name").alias("name"),
    )


def average_all(sums: DataFrame, members: DataFrame) -> DataFrame:
    """prediction = sum / all complete members of the run (a short history shrinks it)."""
    return (sums.join(members_per_run(members), "run_id", "inner")
            .withColumn("prediction", F.col("prediction_sum") / F.col("_n_run_members"))
            .withColumn("n_members", F.col("n_predicted")))


def average_present(sums: DataFrame) -> DataFrame:
    """prediction = sum / members that predicted the player (NULL when none did)."""
    return (sums.withColumn("prediction", F.when(F.col("n_predicted") > 0,
                                                 F.col("prediction_sum") / F.col("n_predicted")))
            .withColumn("n_members", F.col("n_predicted")))
