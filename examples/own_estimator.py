"""An ensemble of the caller's own estimator: ridge regression on the counted statistics.

Any object with ``fit`` and ``load`` can be a family of ensemble members; its
models need ``transform`` and ``save``. This one wraps Spark's linear regression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.models.ensemble import EnsembleConfig, load_members, member_specs, start_run, train_flag, train_members
from rinkcast.operators.features import Vocabulary
from rinkcast.plans.forecast import prepare
from rinkcast.plans.windows import HORIZONS
from rinkcast.session import scratch_path


class RidgeModel:
    def __init__(self, model: LinearRegressionModel):
        self.model = model

    def transform(self, table: DataFrame) -> DataFrame:
        return self.model.transform(table)

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(path)


class Ridge:
    """Least squares plus the sum of squared weights; the constant is free and features are not scaled."""

    def fit(self, table: DataFrame) -> RidgeModel:
        # Spark weighs the penalty against the mean squared error of labels scaled to deviation 1.
        size = table.agg(F.count("*").alias("n"), F.stddev_pop("label").alias("deviation")).first()
        regression = LinearRegression(regParam=size.deviation / size.n, standardization=False, solver="normal")
        return RidgeModel(regression.fit(table))

    def load(self, spark: SparkSession, path: str) -> RidgeModel:
        return RidgeModel(LinearRegressionModel.load(path))


def own_estimator_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two ridge members for each horizon, saved and loaded again, predicting the windows they did not learn from."""
    config = EnsembleConfig(members={(k, "own"): 2 for k in HORIZONS}, estimators={"own": lambda seed: Ridge()})
    no_indicators = Vocabulary({})
    inputs = prepare(spark, tables_dir, HORIZONS, no_indicators)
    model_dir = scratch_path(spark, "own-estimator")
    start_run(spark, model_dir, member_specs(config), no_indicators)
    train_members(spark, inputs.training, config, model_dir)
    models, _ = load_members(spark, model_dir, config)
    held_out = [
        model.transform(inputs.training[s.horizon].filter(~train_flag(config, s.horizon, s.family, s.member))).select(
            "horizon", F.lit(s.member).alias("member"), "playerId", "target_season", "label", "prediction")
        for s, model in models.items()]
    schema = "horizon int, member int, playerId long, target_season int, label double, prediction double"
    return reduce(DataFrame.unionByName, held_out, spark.createDataFrame([], schema))
