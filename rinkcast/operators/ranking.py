"""Exact ranking within groups that never sends a whole large group to one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(...))`` puts every row
of a group into a single task, so one hot group (a run, a season, a list) that
holds a third of all rows would serialize the job. Here the rows are first cut
into ranges of the full order, groups and tie-breakers included:

1. the input is stored once, and its row count gives the number of ranges;
2. ``repartitionByRange`` puts each range of (group, order) into one partition,
   whose number is stored with its rows, so every later step sees the same cut;
3. the totals per (group, range) give each range's offset, a cumulative sum over
   a table with about one row per group and range;
4. an ordinary window counts inside (group, range), and the offset is added.

Ranks with ties count distinct values instead of rows: equal values become one
row with their number, so a value that many rows share is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkcast.session import reliable_checkpoint

OrderSpec = tuple  # (column, descending[, nulls_last])

DEFAULT_ROWS_PER_RANGE = 1_000_000


def _order_column(spec: OrderSpec) -> Column:
    name, desc = spec[0], spec[1]
    nulls_last = spec[2] if len(spec) > 2 else True
    c = F.col(name)
    if desc:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL equals NULL; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({k: f"_r{i}" for i, k in enumerate(keys)})
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r{i}"))
    return left.join(renamed, cond, "inner").drop(*[f"_r{i}" for i in range(len(keys))])


def _count_before(rows: DataFrame, groups: list[str], order_by: Sequence[OrderSpec],
                  n_ranges: int) -> DataFrame:
    """Add ``_before``: the sum of ``_weight`` over the group's rows that come earlier."""
    order = [_order_column(s) for s in order_by]
    ranged = reliable_checkpoint(
        rows.repartitionByRange(n_ranges, *[F.col(g) for g in groups], *order)
        .withColumn("_range", F.spark_partition_id()))
    keys = [*groups, "_range"]
    earlier_ranges = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys).agg(F.sum("_weight").alias("_total")).select(
        *keys, F.coalesce(F.sum("_total").over(earlier_ranges), F.lit(0)).alias("_offset"))
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (_join_null_safe(ranged, offsets, keys)
            .withColumn("_before", F.coalesce(F.sum("_weight").over(earlier_rows), F.lit(0)) + F.col("_offset"))
            .drop("_range", "_offset", "_weight"))


def rank_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[OrderSpec],
              output: str, method: str = "row_number",
              rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``output`` (long): 1-based position of each row within its group.

    ``method='row_number'`` numbers rows 1, 2, 3 in the given order (the order
    must be total for a deterministic result); ``method='rank'`` gives rows equal
    in all ordering columns the same rank, 1 plus the number of rows before them.
    """
    if method not in ("row_number", "rank"):
        raise ValueError(f"unknown ranking method {method!r}")
    groups = list(partition_by)
    stored = reliable_checkpoint(df)
    n_ranges = max(1, -(-stored.count() // rows_per_range))
    if method == "row_number":
        placed = _count_before(stored.withColumn("_weight", F.lit(1)), groups, order_by, n_ranges)
    else:
        keys = list(dict.fromkeys([*groups, *[s[0] for s in order_by]]))
        values = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_weight"))
        placed = _join_null_safe(stored, _count_before(values, groups, order_by, n_ranges), keys)
    return placed.withColumn(output, (F.col("_before") + 1).cast("long")).drop("_before")
