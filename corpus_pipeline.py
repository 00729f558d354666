"""Prepare a corpus for training: keep good, new and clean documents, then encode them.

Each stage works on what the one before it kept, written as Parquet in the
shared folder between stages, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkcast.llm import content_dedup, decontamination, jobs, quality, sentencepiece_codec, simhash
from rinkcast.llm.keys import broadcast_if_small, stored, unused_name, with_row_keys
from rinkcast.session import scratch_path
from rinkcast.sources.tables import read_table


def _without(docs: DataFrame, keyed: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose key is in ``dropped``. Keys are stored first: they are few, and texts then stay in place."""
    keys = broadcast_if_small(stored(dropped.select(row).distinct(), "dropped-rows"))
    return keyed.join(keys, row, "left_anti").select(docs.columns)


def _in_order(rows: DataFrame, row: str) -> DataFrame:
    """id, text: ids that differ for each row and sort by doc_id, missing ones last."""
    return rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row).alias("id"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model, score = jobs.quality_model(spark, docs, sf_dir), unused_name(docs, "score")
    return quality.quality_scores(docs, model, score_column=score).where(F.col(score) >= jobs.GOOD_QUALITY).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of equal texts."""
    row = unused_name(docs, "row")
    keyed = with_row_keys(docs, row)
    return _without(docs, keyed, row, content_dedup.exact_groups(_in_order(keyed, row), "id").where("not kept").select(f"id.{row}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each component of near-duplicates."""
    row = unused_name(docs, "row")
    keyed = with_row_keys(docs, row)
    groups = simhash.near_duplicate_components(_in_order(keyed, row), "id", shingle_words=3, max_distance=3)
    return _without(docs, keyed, row, groups.where("id <> component_id").select(f"id.{row}"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    row = unused_name(docs, "row")
    keyed = with_row_keys(docs, row)
    return _without(docs, keyed, row, decontamination.contained_items(keyed, read_table(spark, sf_dir, "benchmark"), row))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left, with the text they decode to."""
    return sentencepiece_codec.encode_and_decode(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows.

    A stage's table is removed once the next stage has been written.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            store, folder = fs.FileSystem.from_uri(before)
            store.delete_dir(folder)
        before = path
    return docs
