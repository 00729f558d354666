"""Exact duplicates by sorting the contents themselves.

The normalised texts are range-partitioned by sampled splitters, sorted inside
each partition (Spark's external sort spills when it must), and every row is
compared in full with its neighbour. Both orders begin with the start and a hash
of the text, so equal texts stand together, the splitters' sample stays small
however long the texts are, and long texts are only compared when they are
equal. Ids come last, so that many copies spread over as many partitions as they
need. Only stretches at the edge of a partition can go on in the next one: their
texts are compared with each other, a few for each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.session import reliable_checkpoint

# What the same results read in DuckDB, for tables of any size one machine can hold.
EXACT_GROUPS_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(content) AS text_sha256
FROM t WINDOW w AS (PARTITION BY content)
"""

SPLITTER_CHARS = 32


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the stretches of equal neighbouring contents; ``leads`` marks the first row of each.

    Extra rows at the end give the contents of the stretches whose hash is that
    of the partition's first or last row: only those can have equals elsewhere.
    """
    stretch = (TaskContext.get().partitionId() << 40) - 1
    previous = first_hash = last_hash = None
    at_start, at_end = {}, {}
    for batch in batches:
        if not batch.num_rows:
            continue
        content, hashes = batch.column("content"), batch.column("hash")
        leads = np.ones(batch.num_rows, dtype=bool)
        leads[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        leads[0] = content[0].as_py() != previous
        previous = content[-1].as_py()
        numbers = stretch + np.cumsum(leads)
        stretch = int(numbers[-1])
        if first_hash is None:
            first_hash = hashes[0].as_py()
        if hashes[-1].as_py() != last_hash:
            last_hash, at_end = hashes[-1].as_py(), {}
        for kept, edge in ((at_start, first_hash), (at_end, last_hash)):
            for i in np.flatnonzero(leads & (hashes.to_numpy() == edge)).tolist():
                kept[int(numbers[i])] = content[i].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_sha256"), pa.array(numbers), pa.array(leads), pa.nulls(len(numbers), pa.string())],
            names=["id", "text_sha256", "stretch", "leads", "edge_content"])
        id_type = batch.column("id").type
    for number, text in (at_start | at_end).items():
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, id_type), pa.nulls(1, pa.string()), pa.array([number]), pa.array([False]), pa.array([text], pa.string())],
            names=["id", "text_sha256", "stretch", "leads", "edge_content"])


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    became one space. Null counts as the empty text. The smallest id of a group
    stays; ids that are null never stay before others. Of rows that repeat the
    id that stays, one is marked as kept. Other columns are not read.
    """
    content = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    order = [F.substring("content", 1, SPLITTER_CHARS), F.col("hash")]
    rows = (
        docs.select(F.col(id_column).alias("id"), content.alias("content")).withColumn("hash", F.xxhash64("content"))
        .repartitionByRange(*order, F.col("id"))
        .sortWithinPartitions(*order, F.col("content"), F.col("id").asc_nulls_last())
        .withColumn("text_sha256", F.sha2("content", 256))
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    found = reliable_checkpoint(rows.mapInArrow(
        _stretches, f"id {id_type}, text_sha256 string, stretch long, leads boolean, edge_content string"))
    rows = found.where("edge_content is null").drop("edge_content")
    stretches = rows.groupBy("stretch").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    at_edges = found.where("edge_content is not null").select("stretch", "edge_content").join(stretches, "stretch")
    across = at_edges.groupBy("edge_content").agg(F.min("first_id").alias("first_of_all"), F.sum("n").alias("n_of_all"))
    joined = at_edges.join(across, "edge_content").select("stretch", "first_of_all", "n_of_all")
    groups = stretches.join(joined, "stretch", "left").select(
        "stretch", F.coalesce("first_of_all", "first_id").alias("keep_id"), F.coalesce("n_of_all", "n").alias("group_size"))
    return rows.join(groups, "stretch").select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        (F.col("leads") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")
