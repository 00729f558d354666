"""The situational feed: one row per player, season, situation and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.columns import map_of_columns, q
from rinkcast.presets import METRICS, SITUATIONS
from rinkcast.sources.tables import read_table

KEY_COLUMNS = ["playerId", "season", "name", "team", "position", "situation", "games_played"]
TAIL_COLUMNS = ["source_file", "loaded_at"]


def read_situational(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with its declared schema; values untouched (NaN kept)."""
    return read_table(spark, tables_dir, "skater_situations")


def nan_metrics_to_null(df: DataFrame) -> DataFrame:
    """Every NaN metric becomes NULL; all other values pass through."""
    metrics = set(METRICS)
    return df.selectExpr(*[f"nanvl({q(c)}, CAST(NULL AS DOUBLE)) AS {q(c)}" if c in metrics else q(c)
                           for c in df.columns])


def with_metrics_map(df: DataFrame) -> DataFrame:
    """Fold the metric columns into ``metrics map<string,double>`` (all keys present)."""
    return df.select(*KEY_COLUMNS, map_of_columns(METRICS, METRICS).alias("metrics"), *TAIL_COLUMNS)
