"""Structured Streaming ingest of both feeds, and the upsert of deliveries.

Both streams keep the row keys they have seen as streaming state, so a row is
written once however the input is cut into batches, in which order it arrives
or how often it is delivered, and no batch reads what earlier ones wrote. The
state grows with the number of distinct rows; sessions built by this library
hold it in RocksDB, outside the JVM's heap. Every micro-batch goes to its own
``batch=<id>`` folder in overwrite mode, so a batch replayed after a stop
rewrites the same folder. Rows that fail validation go to a quarantine folder
of the same batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rinkcast.operators.deliveries import DELIVERED_ROW, PLAYER_SEASON
from rinkcast.presets import BOXSCORE_RAW_SCHEMA, SITUATIONAL_SCHEMA, SITUATIONS
from rinkcast.session import reliable_checkpoint, scratch_path
from rinkcast.sources.boxscore import parse_boxscore, rejected_lines
from rinkcast.sources.situational import nan_metrics_to_null, with_metrics_map
from rinkcast.sources.tables import is_stored, table_path


def stream_source(tables_dir: str, name: str) -> str:
    """A streaming source path for one table: its folder, or a glob naming its file.

    The file source watches folders; a table stored as a single file next to
    others is watched through a one-file glob in its folder.
    """
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return path
    return os.path.join(tables_dir, f"[{name[0]}]{name[1:]}.parquet")


LINE_KEY = ["file_name", "line_no"]
# Files that one micro-batch takes; a backlog is worked off in few batches.
FILES_PER_BATCH = 1000


def _read_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(os.path.join(path, "batch=*"))
    except AnalysisException:
        return None


def _run_stream(rows: DataFrame, key: list[str], checkpoint: str, outputs: dict) -> None:
    """Send every row whose ``key`` no earlier row had to each output, until the source is drained.

    ``outputs`` maps a folder to the function that selects its rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for folder, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    (rows.dropDuplicates(key).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_situational_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Ingest situational rows until the source is drained (restartable)."""
    stream = (spark.readStream.schema(SITUATIONAL_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    valid = F.coalesce(F.col("situation").isin(SITUATIONS), F.lit(False))
    _run_stream(stream, DELIVERED_ROW, checkpoint, {
        os.path.join(out_dir, "clean"): lambda batch: nan_metrics_to_null(batch.filter(valid)),
        os.path.join(out_dir, "quarantine"): lambda batch: nan_metrics_to_null(batch.filter(~valid))})


def read_situational_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _read_written(spark, os.path.join(out_dir, "clean"), SITUATIONAL_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], SITUATIONAL_SCHEMA)
    return with_metrics_map(rows)


def stream_situational_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The situational feed ingested as a stream: distinct valid rows, NaN as NULL."""
    base = scratch_path(spark, "situational-stream")
    run_situational_stream(spark, stream_source(tables_dir, "skater_situations"),
                           os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return read_situational_ingest(spark, os.path.join(base, "out"))


BOX_OUT_SCHEMA = ("file_name string, line_no int, season int, player_name string, team string, "
                  "pos string, games bigint, g bigint, a bigint, pts bigint, plus_minus bigint, "
                  "pim bigint, sog bigint, gwg bigint, pp_g bigint, pp_a bigint, sh_g bigint, "
                  "sh_a bigint, hits bigint, blk bigint")


def run_boxscore_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Parse box-score lines as they arrive; banner and header are known by line number."""
    stream = (spark.readStream.schema(BOXSCORE_RAW_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    _run_stream(stream, LINE_KEY, checkpoint, {os.path.join(out_dir, "data"): parse_boxscore,
                                               os.path.join(out_dir, "quarantine"): rejected_lines})


def read_boxscore_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _read_written(spark, os.path.join(out_dir, "data"), BOX_OUT_SCHEMA)
    return rows if rows is not None else spark.createDataFrame([], BOX_OUT_SCHEMA)


def stream_boxscore_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-score lines ingested as a stream: one typed row per data line."""
    base = scratch_path(spark, "boxscore-stream")
    run_boxscore_stream(spark, stream_source(tables_dir, "boxscore_raw"),
                        os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    return read_boxscore_ingest(spark, os.path.join(base, "out"))


# ---------------------------------------------------------------- delivery upsert

LOG_SCHEMA = "season int, loaded_at timestamp, revision int"


class SeasonTable:
    """A table keyed by (playerId, season, situation) that deliveries replace by player-season.

    A commit merges every delivery not applied yet (per player-season the latest
    delivery wins, which is what applying them one by one in load order yields).
    It writes a new revision of the seasons that these deliveries name and leaves
    all other seasons where they are. The log gets the commit's (season, delivery)
    pairs last, in one write: it tells which deliveries are applied and which
    revision of a season is current. A stop before that leaves the table as it
    was, and a restart commits the same deliveries again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log_path = os.path.join(path, "_log")

    def log(self) -> DataFrame:
        if not is_stored(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _revision(self) -> int:
        return self.log().agg(F.max("revision")).first()[0] or 0

    def current(self) -> DataFrame:
        # One row per season: bounded for the driver and for the broadcast, which prunes the folders read.
        newest = self.log().groupBy("season").agg(F.max("revision").alias("revision"))
        folders = [os.path.join(self.path, f"revision={r['revision']}")
                   for r in newest.select("revision").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], SITUATIONAL_SCHEMA)
        schema = T.StructType([*SITUATIONAL_SCHEMA.fields, T.StructField("revision", T.IntegerType())])
        stored = self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        return (stored.join(F.broadcast(newest), ["season", "revision"], "left_semi")
                .select(*SITUATIONAL_SCHEMA.names))

    def commit(self, deliveries: DataFrame) -> bool:
        """Merge the deliveries (distinct ``loaded_at``) not applied yet; False if there are none.

        Rows without a player, season or load time belong to no delivery and are left out.
        """
        revision = self._revision() + 1
        applied = self.log().select("loaded_at").distinct()
        pending = deliveries.dropna(subset=[*PLAYER_SEASON, "loaded_at"]).join(applied, "loaded_at", "left_anti")
        entries = reliable_checkpoint(pending.select("season", "loaded_at").distinct()
                                      .withColumn("revision", F.lit(revision)))
        if entries.isEmpty():
            return False
        state = self.current().join(F.broadcast(entries.select("season").distinct()), "season", "left_semi")
        rows = nan_metrics_to_null(pending.filter(F.col("situation").isin(SITUATIONS))).dropDuplicates(DELIVERED_ROW)
        held = state.groupBy(*PLAYER_SEASON).agg(F.max("loaded_at").alias("_held"))
        # A delivery replaces every player-season it names, even one of which no row is valid.
        latest_new = pending.groupBy(*PLAYER_SEASON).agg(F.max("loaded_at").alias("_new"))
        winners = (latest_new.join(held, PLAYER_SEASON, "left")
                   .filter(F.col("_held").isNull() | (F.col("_held") <= F.col("_new"))))
        incoming = rows.join(winners, PLAYER_SEASON, "inner").filter(
            F.col("loaded_at") == F.col("_new")).drop("_new", "_held")
        kept = state.join(winners.select(*PLAYER_SEASON), PLAYER_SEASON, "left_anti")
        (kept.unionByName(incoming).write.mode("overwrite").partitionBy("season")
         .parquet(os.path.join(self.path, f"revision={revision}")))
        entries.write.mode("append").parquet(self.log_path)
        return True


def upsert_season_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the situational deliveries in load order; later deliveries replace player-seasons."""
    feed = spark.read.schema(SITUATIONAL_SCHEMA).parquet(table_path(tables_dir, "skater_situations"))
    table = SeasonTable(spark, scratch_path(spark, "season-table"))
    table.commit(feed)
    return with_metrics_map(table.current())
