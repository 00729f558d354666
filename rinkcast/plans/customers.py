"""A stand-in season panel from order tables: customers as players, order
years as seasons, order status as situation. It exercises the window rule on
data with naturally occurring gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.operators.windows import consecutive_windows
from rinkcast.sources.tables import read_table

STATUSES = ["F", "O", "P"]


def customer_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer and order year: orders, totals overall and per status."""
    orders = read_table(spark, tables_dir, "orders").select(
        "o_custkey", "o_orderdate", "o_orderstatus", "o_totalprice")
    customer = read_table(spark, tables_dir, "customer").select(
        "c_custkey", "c_nationkey", "c_mktsegment")
    nation = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    joined = (orders.filter(F.col("o_orderdate").isNotNull())
              .join(customer, F.col("o_custkey") == F.col("c_custkey"), "inner"))
    price = F.col("o_totalprice").cast("decimal(38,4)")
    per_year = joined.groupBy("c_custkey", F.year("o_orderdate").alias("season")).agg(
        F.first("c_nationkey").alias("c_nationkey"), F.first("c_mktsegment").alias("position"),
        F.count(F.lit(1)).alias("games_played"),
        F.sum(price).cast("double").alias("all_total"),
        *[F.sum(F.when(F.col("o_orderstatus") == s, price)).cast("double").alias(f"{s}_total")
          for s in STATUSES])
    with_team = per_year.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return with_team.select(F.col("c_custkey").cast("long").alias("custkey"),
                            F.col("season").cast("int"), F.col("n_name").alias("team"), "position",
                            F.col("games_played").cast("long"), "all_total",
                            *[f"{s}_total" for s in STATUSES])


def customer_training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive-year windows of the customer panel, labelled by the target year's total."""
    panel = customer_year_panel(spark, tables_dir)
    frames = []
    for k in (1, 2, 3):
        w = consecutive_windows(panel, "custkey", "season", k + 1, ["all_total"])
        frames.append(w.select("custkey", F.lit(k).alias("horizon"),
                               F.col("last_period").alias("target_season"),
                               F.col(f"all_total_{k}").alias("label")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
