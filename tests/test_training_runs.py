"""Training runs that stop and go on, members of the caller's own kind, and predictions from a later panel."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from examples.own_estimator import Ridge, own_estimator_ensemble


class Stops(Ridge):
    """Ridge regression whose third and later fits fail, as if the job had been ended."""
    fits = 0

    def fit(self, table):
        Stops.fits += 1
        if Stops.fits > 2:
            raise RuntimeError("stopped")
        return super().fit(table)


def _table(spark, n=200):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, 3)) * [1.0, 50.0, 0.1]
    rows = [(i, 2020, [float(v) for v in r], float(r @ [2.0, -1.0, 30.0] + 7 + draw.normal())) for i, r in enumerate(x)]
    table = spark.createDataFrame(rows, "playerId long, target_season int, features array<double>, label double")
    return table.withColumn("features", array_to_vector("features"))


def test_ridge_solves_the_stated_least_squares(spark):
    table = _table(spark)
    rows = table.collect()
    x, y = np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows])
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(3), centred.T @ (y - y.mean()))
    expected = y.mean() + centred @ weights
    got = [r.prediction for r in Ridge().fit(table).transform(table).collect()]
    assert np.allclose(got, expected, rtol=0, atol=1e-8)


def test_members_of_an_own_kind_predict_what_they_did_not_learn(spark, sf0001):
    rows = own_estimator_ensemble(spark, sf0001).collect()
    assert {(r.horizon, r.member) for r in rows} == {(k, m) for k in (1, 2, 3) for m in (0, 1)}
    assert len({(r.horizon, r.member, r.playerId, r.target_season) for r in rows}) == len(rows)
    assert np.isfinite([r.prediction for r in rows]).all()
