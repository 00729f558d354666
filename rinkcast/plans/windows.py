"""History windows, labels and current features of the season panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.operators.features import feature_names, feature_vectors, fit_vocabulary, one_hot, stored_places
from rinkcast.operators.windows import histories, slot_suffix, unique_rows, windows_of
from rinkcast.plans.panel import PANEL_COLUMNS, build_panel
from rinkcast.session import reliable_checkpoint, scratch_path

# Panel columns carried per slot: everything but the entity and past fantasy points.
SLOT_COLUMNS = [c for c in PANEL_COLUMNS if c not in ("playerId", "Fantasy_Points")]
HORIZONS = (1, 2, 3)


def unique_panel_of(panel: DataFrame) -> DataFrame:
    return unique_rows(panel, ["playerId", "season"])


def season_histories(panel: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each season of a player beside those just before it, as far back as a label and the longest horizon need.

    Every horizon is read from this one pass. ``extra`` names panel columns that
    are carried besides the usual ones.
    """
    carry = list(dict.fromkeys([*SLOT_COLUMNS, *extra, "Fantasy_Points"]))
    return histories(panel, "playerId", "season", max(HORIZONS) + 1, carry)


def labelled_of(rows: DataFrame, horizon: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Training windows in ``season_histories``: ``horizon`` seasons followed by the labelled target season.

    The label is the target season's score, NULL as 0.
    """
    slots = [*SLOT_COLUMNS, *extra]
    windows = windows_of(rows, "playerId", "season", horizon + 1, [*slots, *(["Fantasy_Points"] if "Fantasy_Points" not in extra else [])])
    slot_cols = [c + slot_suffix(s) for s in range(horizon) for c in slots]
    return windows.select("playerId", F.lit(horizon).alias("horizon"), F.col("last_period").alias("target_season"),
                          F.coalesce("Fantasy_Points" + slot_suffix(horizon), F.lit(0.0)).alias("label"), *slot_cols)


def labelled_windows(panel: DataFrame, horizon: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Training windows of one horizon straight from a panel."""
    return labelled_of(season_histories(panel, extra), horizon, extra)


def current_of(rows: DataFrame, horizon: int, latest: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Windows in ``season_histories`` of the last ``horizon`` seasons, ending in ``latest``."""
    windows = windows_of(rows.filter(F.col("season") == latest), "playerId", "season", horizon, [*SLOT_COLUMNS, *extra])
    last = slot_suffix(horizon - 1)
    return (windows.withColumnsRenamed({"first_period": "first_season", "last_period": "last_season"})
            .withColumns({"horizon": F.lit(horizon), "_games_L": F.col("games_played" + last), "_team_L": F.col("team" + last)}))


def current_windows(panel: DataFrame, horizon: int, latest: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current windows of one horizon straight from a panel."""
    return current_of(season_histories(panel, extra), horizon, latest, extra)


def latest_season(panel: DataFrame) -> int:
    return panel.agg(F.max("season")).collect()[0][0]


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _panel_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_histories(unique_panel_of(build_panel(spark, tables_dir)))


def _each_horizon(seasons) -> Column:
    """Row by row, every horizon that fits into ``seasons`` consecutive ones."""
    return F.explode(F.filter(F.array(*[F.lit(k) for k in HORIZONS]), lambda k: k <= seasons)).alias("horizon")


def history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k consecutive seasons of a player side by side, for k of 1, 2 and 3."""
    rows = _panel_histories(spark, tables_dir).select("playerId", "season", _each_horizon(F.col("run")))
    return rows.select("playerId", "horizon", (F.col("season") - F.col("horizon") + 1).alias("first_season"),
                       F.col("season").alias("last_season"))


def attach_next_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History windows labelled with the next season's score; players absent then dropped."""
    return _panel_histories(spark, tables_dir).select(
        "playerId", _each_horizon(F.col("run") - 1), F.col("season").alias("target_season"),
        F.coalesce("back0.Fantasy_Points", F.lit(0.0)).alias("label"))


def training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled windows for k of 1, 2, 3; one training table written per horizon."""
    # Three writes read the histories: sorted and stored once.
    rows = reliable_checkpoint(_panel_histories(spark, tables_dir))
    base = scratch_path(spark, "training-windows")
    frames = []
    for k in HORIZONS:
        path = f"{base}/horizon={k}"
        labelled_of(rows, k).write.mode("overwrite").parquet(path)
        frames.append(spark.read.parquet(path).select("playerId", "horizon", "target_season", "label"))
    return _stack(frames)


def _ending_in_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories that end in the panel's latest season (one value, so broadcasting it is bounded)."""
    rows = reliable_checkpoint(_panel_histories(spark, tables_dir).select("playerId", "season", "run", "back0"))
    return rows.join(F.broadcast(rows.agg(F.max("season").alias("season"))), "season", "left_semi")


def current_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled windows ending in the latest season, one per player and horizon."""
    return _ending_in_latest(spark, tables_dir).select("playerId", _each_horizon(F.col("run")), "back0.games_played", "back0.team")


def eligibility_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current windows that also meet the name-keyed rule: season L-k present for k >= 2."""
    rows = _ending_in_latest(spark, tables_dir).select("playerId", "run", _each_horizon(F.col("run")))
    return rows.filter((F.col("horizon") == 1) | (F.col("run") > F.col("horizon"))).select("playerId", "horizon")


def split_features_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with the label beside the number of features of their horizon."""
    panel = build_panel(spark, tables_dir)
    vocab = fit_vocabulary(panel)
    sizes = F.create_map(*[F.lit(v) for k in HORIZONS for v in (k, len(feature_names(k, vocab)))])
    return season_histories(unique_panel_of(panel)).select(
        "playerId", _each_horizon(F.col("run") - 1), F.col("season").alias("target_season"),
        F.coalesce("back0.Fantasy_Points", F.lit(0.0)).alias("label")).withColumn("n_features", sizes[F.col("horizon")])


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel without names, team and position as 0/1 indicators of a frozen vocabulary."""
    panel = build_panel(spark, tables_dir)
    return one_hot(panel, fit_vocabulary(panel))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full training rows per horizon: the label and the stored places of the feature vector with their values."""
    panel = build_panel(spark, tables_dir)
    vocab = fit_vocabulary(panel)
    rows = reliable_checkpoint(season_histories(unique_panel_of(panel)))
    frames = []
    for k in HORIZONS:
        f = feature_vectors(labelled_of(rows, k), k, vocab, ["playerId", "horizon", "target_season", "label"])
        frames.append(f.withColumn("features", stored_places(F.col("features"))))
    return _stack(frames)


def scoring_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled feature rows of the latest seasons per horizon, in the training layout."""
    panel = build_panel(spark, tables_dir)
    vocab = fit_vocabulary(panel)
    rows = reliable_checkpoint(season_histories(unique_panel_of(panel)))
    latest = latest_season(rows)
    frames = []
    for k in HORIZONS:
        f = feature_vectors(current_of(rows, k, latest), k, vocab, ["playerId", "horizon"])
        frames.append(f.withColumn("features", stored_places(F.col("features"))))
    return _stack(frames)
