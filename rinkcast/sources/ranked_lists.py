"""Ranked player lists, delivered as text files in which only the order of lines gives the rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.columns import strip_ws, unquote
from rinkcast.operators.ranking import rank_rows
from rinkcast.sources.tables import read_table


def read_ranked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ranked_lists")


LIST = ["list_id", "source", "edition"]


def write_list_files(lines: DataFrame, out_dir: str) -> None:
    """One text file per list, under a folder that names its list_id, source and edition; lines end in CR and LF."""
    (lines.repartition(*LIST).sortWithinPartitions(*LIST, "line_no").select(*LIST, F.coalesce("entry", F.lit("")).alias("entry"))
     .write.option("lineSep", "\r\n").partitionBy(*LIST).text(out_dir))


def read_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all list files in ``folder``, read in one job; only a line feed ends a line.

    A long file is read in blocks by several tasks. ``block`` and ``line_no``
    keep the order of a file's lines: where the block starts, and a number that
    rises within it.
    """
    raw = (spark.read.schema("entry string, list_id long, source string, edition int").option("lineSep", "\n").text(folder)
           .select(*LIST, "entry", F.col("_metadata.file_block_start").alias("block")))
    return raw.withColumn("line_no", F.monotonically_increasing_id())


def list_entries(lines: DataFrame) -> DataFrame:
    """One row per non-blank entry of every list, numbered from 1 in line order.

    Values are trimmed and unquoted (doubled inner quotes made single); junk
    values are kept. All lists are read in one job.
    """
    values = (lines.withColumn("value", unquote(strip_ws("entry")))
              .filter(F.col("value") != ""))
    order = [(c, False) for c in ("block", "line_no") if c in lines.columns]
    ranked = rank_rows(values, LIST, order, "position")
    return ranked.select(*LIST, F.col("position").cast("int").alias("position"), "value")
