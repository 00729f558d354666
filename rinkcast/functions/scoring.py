"""Weighted fantasy scores compiled from a weight preset into one Column.

The preset table is tiny and fixed (a dozen weights per preset), so it is read
once on the driver and compiled into a single arithmetic expression: no join,
no shuffle, and the score stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.presets import STATISTIC_COLUMNS

_EXACT = "decimal(24,6)"


def preset_weights(weights: DataFrame, preset: str) -> dict[str, Decimal]:
    """Statistic -> weight for one preset, keyed by scored-column name."""
    rows = (weights.filter(F.col("preset") == preset)
            .groupBy("statistic").agg(F.sum("weight").alias("weight")).collect())
    if not rows:
        raise ValueError(f"preset {preset!r} has no weights")
    out: dict[str, Decimal] = {}
    for r in rows:
        column = STATISTIC_COLUMNS.get(r["statistic"], r["statistic"])
        out[column] = out.get(column, Decimal(0)) + r["weight"]
    return out


def weighted_score(weights: dict[str, Decimal], columns: list[str],
                   truncate: bool = False, skip_missing: bool = False) -> Column:
    """Sum of weight x statistic, computed in decimals and returned as double.

    A NULL statistic makes the score NULL. A weight whose column is absent is an
    error unless ``skip_missing``; ``truncate`` applies each statistic truncated
    toward zero to an integer first.
    """
    present = set(columns)
    terms = []
    for column, weight in weights.items():
        if column not in present:
            if skip_missing:
                continue
            raise ValueError(f"scored column {column!r} is missing from the input")
        value = F.col(column)
        if truncate:
            value = value.cast("double").cast("long")
        w = F.lit(weight).cast("decimal(6,2)")
        terms.append(value.cast(_EXACT) * w)
    if not terms:
        return F.lit(0.0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("double")
