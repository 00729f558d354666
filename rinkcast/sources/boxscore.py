"""The box-score feed, delivered as raw CSV lines with no player id.

Each file has a banner (line 1), a header whose names repeat (line 2), then data
lines of 17 fields. Fields are assigned by position, so the repeated header
names are never used; the season comes from the file name.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.functions.parsing import csv_record, is_integer, is_optional_integer, strip_one_cr, to_long
from rinkcast.presets import BOX_FIELDS, BOX_INT_FIELDS
from rinkcast.sources.tables import read_table


def read_boxscore_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "boxscore_raw")


def season_from_file_name(c: str | Column = "file_name") -> Column:
    """The four digits after 'boxscore' in the file name, as int."""
    return F.regexp_extract(F.col(c) if isinstance(c, str) else c,
                            r"boxscore([0-9]{4})", 1).try_cast("int")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (the line's fields by position; NULL if not 17) and ``_kind``.

    ``_kind`` is 'data', 'skip' (lines 1-2 and empty lines), 'field_count' or
    'not_integer'.
    """
    clean = strip_one_cr("line")
    # As a generated row, a record is parsed once; as a plain column, each check below would parse its line anew.
    df = lines.select("*", F.explode(F.array(csv_record(clean, BOX_FIELDS))).alias("_fields"))

    def field(name: str) -> Column:
        return F.coalesce(F.col("_fields")[name], F.lit(""))

    first, *others = [f for f in BOX_FIELDS if f in BOX_INT_FIELDS]
    ints_ok = reduce(and_, [is_optional_integer(field(f)) for f in others], is_integer(field(first)))
    kind = (F.when((F.col("line_no") <= 2) | (clean == ""), F.lit("skip"))
            .when(F.col("_fields").isNull() | F.col("_fields._malformed").isNotNull(), F.lit("field_count"))
            .when(~ints_ok, F.lit("not_integer"))
            .otherwise(F.lit("data")))
    return df.withColumn("_kind", kind)


def parse_data_lines(classified: DataFrame) -> DataFrame:
    """Typed box-score rows from lines classified as data."""
    cols = [F.col("file_name"), F.col("line_no"), season_from_file_name().alias("season")]
    for name in BOX_FIELDS:
        value = F.coalesce(F.col("_fields")[name], F.lit(""))
        cols.append((to_long(value) if name in BOX_INT_FIELDS else value).alias(name))
    return classified.filter(F.col("_kind") == "data").select(*cols)


def parse_boxscore(lines: DataFrame) -> DataFrame:
    """Raw lines -> one typed row per data line (repeats kept)."""
    return parse_data_lines(classify_lines(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither banner, header, blank nor valid data, with the reason."""
    return (classify_lines(lines)
            .filter(F.col("_kind").isin("field_count", "not_integer"))
            .select("file_name", "line_no", "line", F.col("_kind").alias("reason")))
