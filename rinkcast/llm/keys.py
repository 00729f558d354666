"""Small tables of row keys beside large tables of texts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.session import scratch_path

# Keys of so many rows fit into every executor, about 50 bytes each.
SMALL_ROWS = 1_000_000


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once as Parquet, so that later steps neither repeat its work nor guess its size."""
    path = scratch_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """``keys`` marked to be broadcast up to ``SMALL_ROWS`` rows; beyond, Spark joins both sides by shuffling."""
    return F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``table`` has it (case does not count)."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _place_in_files(docs: DataFrame) -> Column:
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a key for each row, as ids may be missing or repeated.

    Rows read straight from Parquet are known by their place in the files, so no
    text is copied. Others are numbered and stored, so that all readings agree.
    """
    try:
        return docs.select("*", _place_in_files(docs).alias(name))
    except AnalysisException:
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "rows-with-keys")
