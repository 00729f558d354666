"""The feeds as delivered files: headed CSV per season, and box-score text files.

Situational files are read in one scan over all seasons with a declared
schema (nothing inferred; the header is checked against it). Box-score files
carry a banner and a header with repeated names, so each file is read whole,
split into numbered lines, and parsed by position like the stored lines;
a file is one season (thousands of lines), so a whole-file record is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkcast.presets import SITUATIONAL_SCHEMA
from rinkcast.session import reliable_checkpoint
from rinkcast.sources.situational import nan_metrics_to_null

MALFORMED = "_malformed"
CSV_READ = {"header": "true", "enforceSchema": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED, "nanValue": "NaN",
            "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""',
             "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


def write_situational_csv(df: DataFrame, out_dir: str) -> None:
    """One folder of headed CSV files per season."""
    (df.withColumn("_season", F.col("season")).write.mode("overwrite").options(**CSV_WRITE)
     .partitionBy("_season").csv(out_dir))


def read_situational_csv(spark: SparkSession, paths: str | list[str], quarantine_dir: str | None = None) -> DataFrame:
    """Headed situational CSV files of any number of seasons; NaN metrics become NULL.

    Lines with a field too few or too many, or with one of the wrong type, are
    left out. Given ``quarantine_dir``, they are written there with the name of
    their file; without it, the first such line stops the read.
    """
    schema = T.StructType([*SITUATIONAL_SCHEMA.fields, T.StructField(MALFORMED, T.StringType())])
    rows = spark.read.schema(schema).options(**(CSV_READ | ({} if quarantine_dir else {"mode": "FAILFAST"}))).csv(paths)
    if quarantine_dir:
        # Parsed once and stored: Spark does not read malformed lines alone.
        rows = reliable_checkpoint(rows.select("*", F.col("_metadata.file_path").alias("file")))
        rows.filter(F.col(MALFORMED).isNotNull()).select("file", F.col(MALFORMED).alias("line")).write.parquet(quarantine_dir)
        rows = rows.filter(F.col(MALFORMED).isNull())
    return nan_metrics_to_null(rows.select(*SITUATIONAL_SCHEMA.fieldNames()))


def write_box_files(lines: DataFrame, out_dir: str) -> None:
    """Each delivered file's lines, in line order, as a text file under file_name=<name>."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.mode("overwrite").partitionBy("file_name").text(out_dir))


def read_box_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, line) of box-score text files, line numbers from 1.

    ``file_name`` is the value of a ``file_name=`` folder when present, else
    the file's own name.
    """
    raw = spark.read.text(paths, wholetext=True)
    if "file_name" not in raw.columns:
        raw = raw.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_name"), r"([^/]+)$", 1))
    body = F.regexp_replace("value", r"\n\z", "")
    return (raw.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("_i", "line"))
            .select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "line"))
