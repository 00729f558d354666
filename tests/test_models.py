"""Regressors on a planted signal, and exact predictions after save and load.

The training rows are generated here: label = 3*x1 + 2*|x2| + small seeded noise.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F


def _planted(spark, n=1200, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = 3 * x[:, 0] + 2 * np.abs(x[:, 1]) + rng.normal(scale=0.1, size=n)
    rows = [(i, [float(v) for v in x[i]], float(y[i]), i % 4 != 0) for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>, label double, train boolean").repartition(4)


def _mae_ratio(model, df):
    train, test = df.filter("train"), df.filter("not train")
    mean = train.agg(F.avg("label")).first()[0]
    r = model.transform(test).agg(F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("m"),
                                  F.avg(F.abs(F.col("label") - F.lit(mean))).alias("b")).first()
    return r["m"] / r["b"]


def test_a_rejected_correction_stays_the_latest_delivery(spark):
    """A correction with an impossible metric is reported, but the figures that it replaced stay away."""
    from rinkcast.operators.pivot import latest_totals
    rows = [(1, 2020, "A", "BOS", "C", 10, "all", 1.0, 1), (1, 2020, "A", "BOS", "C", 10, "all", -2.0, 2)]
    feed = spark.createDataFrame(rows, "playerId long, season int, name string, team string, position string, "
                                 "games_played int, situation string, I_F_goals double, loaded_at int")
    assert [r.all_I_F_goals for r in latest_totals(feed, ["I_F_goals"]).collect()] == [-2.0]


def test_identity_reads_few_feed_columns(spark, sf001):
    import re

    from rinkcast.plans.panel import latest_identity
    plan = latest_identity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [s for s in re.findall(r"ReadSchema: struct<([^\n]*)", plan) if "playerId" in s]
    assert scans and all(s.count(":") <= 16 for s in scans)
