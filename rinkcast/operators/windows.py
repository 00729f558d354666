"""Runs of consecutive periods per entity, laid out side by side.

Rows are sorted once by entity and period, and each looks back at the ones
before it. An entity has one row per period, so its rows are few and the pass
needs one shuffle of the table, however many window lengths are read from it.
A gap in the periods ends a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_rows(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` occur exactly once (groups of more rows are left out).

    Rows are dealt and sorted by the first key, as ``histories`` needs them, so
    both share one shuffle.
    """
    equal = Window.partitionBy(keys[0]).orderBy(*keys[1:]).rangeBetween(Window.currentRow, Window.currentRow)
    return panel.withColumn("_k", F.count(F.lit(1)).over(equal)).filter(F.col("_k") == 1).drop("_k")


def slot_suffix(slot: int) -> str:
    """Column suffix of a slot, oldest first: none, _1, _2, ..."""
    return "" if slot == 0 else f"_{slot}"


def histories(panel: DataFrame, entity: str, period: str, length: int, carry: Sequence[str]) -> DataFrame:
    """Each row of ``panel`` with the rows of up to ``length`` - 1 periods just before it.

    ``panel`` holds at most one row per (entity, period). Output: ``entity``, ``period``,
    ``run`` (how many consecutive periods end here, at most ``length``) and ``back0``,
    ``back1``, ...: the ``carry`` columns of this row, of the one before it, and so on.
    """
    order = Window.partitionBy(entity).orderBy(period)
    rows = panel.select(entity, period, F.struct(*[F.col(c) for c in carry] or [F.lit(0)]).alias("back0"))
    before = range(1, length)
    # Periods are distinct, so the i-th row before is i periods back only if none between is missing.
    linked = [F.coalesce(F.lag(period, i).over(order) == F.col(period) - i, F.lit(False)).cast("int") for i in before]
    return rows.select(entity, period, sum(linked, F.lit(1)).alias("run"), "back0",
                       *[F.lag("back0", i).over(order).alias(f"back{i}") for i in before])


def windows_of(rows: DataFrame, entity: str, period: str, length: int, carry: Sequence[str]) -> DataFrame:
    """The windows of ``length`` periods in ``histories``, every slot present.

    Output: ``entity``, ``first_period``, ``last_period``, and ``c{suffix}`` for each
    carried column ``c`` and slot, oldest first.
    """
    slots = [F.col(f"back{length - 1 - s}.{c}").alias(f"{c}{slot_suffix(s)}") for s in range(length) for c in carry]
    return rows.filter(F.col("run") >= length).select(
        entity, (F.col(period) - (length - 1)).alias("first_period"), F.col(period).alias("last_period"), *slots)


def consecutive_windows(panel: DataFrame, entity: str, period: str, length: int, carry: Sequence[str]) -> DataFrame:
    """Windows of one ``length`` straight from a panel."""
    return windows_of(histories(panel, entity, period, length, carry), entity, period, length, carry)
