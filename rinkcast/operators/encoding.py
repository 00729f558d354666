"""Ordinal codes: every column's values replaced by their place in sorted order.

All columns are handled together. Each row is unpivoted into (column, value)
cells, and the distinct cells are ranked per column. Codes come back in two
ways, whatever the number of columns: values that fill a fair share of a column
are few, so their codes are broadcast, and only cells with rarer values move to
a join. Values keep their type in the cells, so large ids stay apart and text
sorts by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.columns import q, sql_str
from rinkcast.operators.ranking import rank_rows
from rinkcast.session import reliable_checkpoint

UNKNOWN_CODE = -1
# A value is frequent if it fills one in so many rows; a column has no more frequent values than that.
FREQUENT_ONE_IN = 1000
_ROW = "_row_id"


def _cell(column: str, kind: str) -> str:
    """SQL of one cell: the column's name and its value in the field of its type."""
    fields = {"whole": ("BIGINT", ("byte", "short", "integer", "long")),
              "real": ("DOUBLE", ("float", "double", "decimal")),
              "text": ("STRING", ("string",))}
    if not any(kind in kinds for _, kinds in fields.values()):
        raise ValueError(f"column {column!r} has no ordinal codes: type {kind}")
    value = f"nanvl({q(column)}, NULL)" if kind in ("float", "double") else q(column)
    parts = ", ".join(f"'{name}', CAST({value if kind in kinds else 'NULL'} AS {sql_type})"
                      for name, (sql_type, kinds) in fields.items())
    return (f"named_struct('column', {sql_str(column)}, 'value', "
            f"CASE WHEN {value} IS NOT NULL THEN named_struct({parts}) END)")


def cells_of(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and column: ``keep``, ``column`` and its typed ``value`` (NULL and NaN: NULL)."""
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    cells = ", ".join(_cell(c, kinds[c].split("(")[0]) for c in columns)
    return df.select(*keep, F.expr(f"inline(array({cells}))"))


def fit_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Table (column, value, code, frequent): 0-based place of each distinct non-NULL value of a column."""
    stored = reliable_checkpoint(df.select(*columns))
    counted = cells_of(stored, columns).filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("_n"))
    ranked = rank_rows(counted, ["column"], [("value", False)], "_place")
    return ranked.select("column", "value", (F.col("_place") - 1).alias("code"),
                         (F.col("_n") * FREQUENT_ONE_IN >= stored.count()).alias("frequent"))


def encode(df: DataFrame, codes: DataFrame, columns: Sequence[str], output: str = "codes") -> DataFrame:
    """Replace ``columns`` by ``output``, a map of column name to code; values without a code give -1.

    The broadcast codes are at most ``FREQUENT_ONE_IN`` for each column. NULL
    cells and those with a frequent value stay where their row is.
    """
    keep = [c for c in df.columns if c not in columns]
    # Stored, so that a repeated task finds the same row numbers.
    rows = reliable_checkpoint(df.withColumn(_ROW, F.monotonically_increasing_id()))
    frequent = codes.filter("frequent").select("column", "value", "code")
    cells = cells_of(rows.repartition(_ROW), columns, [_ROW]).join(F.broadcast(frequent), ["column", "value"], "left")
    here = F.col("value").isNull() | F.col("code").isNotNull()
    rare = cells.filter(~here).drop("code").join(codes.filter("not frequent"), ["column", "value"], "left")

    def mapped(some: DataFrame, name: str) -> DataFrame:
        entry = F.struct("column", F.coalesce("code", F.lit(UNKNOWN_CODE)).cast("long").alias("code"))
        return some.groupBy(_ROW).agg(F.collect_list(entry).alias(name))

    near = rows.select(_ROW, *keep).join(mapped(cells.filter(here), "_near"), _ROW, "left")
    none = F.expr("array_remove(array(named_struct('column', '', 'code', 0L)), named_struct('column', '', 'code', 0L))")
    both = near.join(mapped(rare, "_far"), _ROW, "left")
    return both.select(*keep, F.map_from_entries(F.concat(F.coalesce("_near", none), F.coalesce("_far", none))).alias(output))
