"""General Column helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space but Java's \s does not.
_WS = r"[\s\x1c-\x1f]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values through ``mapping`` in one pass; others pass through.

    Exact, case-sensitive comparison; an output is never recoded again.
    """
    column = col_(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(column == F.lit(old), F.lit(new)) if expr is None
                else expr.when(column == F.lit(old), F.lit(new)))
    return column if expr is None else expr.otherwise(column)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def unquote(c: str | Column) -> Column:
    """Drop one pair of surrounding double quotes and undouble inner quotes."""
    column = col_(c)
    quoted = (F.length(column) >= 2) & column.startswith('"') & column.endswith('"')
    body = column.substr(F.lit(2), F.length(column) - F.lit(2))
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(column)


def q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"



def map_of_columns(keys: Iterable[str], columns: Iterable[str]) -> Column:
    """map<string, value> of literal ``keys`` to ``columns``, built as one SQL expression.

    One expression string keeps wide maps (hundreds of keys) to a single call
    into the JVM instead of several per key.
    """
    ks = ", ".join(sql_str(k) for k in keys)
    vs = ", ".join(q(c) for c in columns)
    return F.expr(f"map_from_arrays(array({ks}), array({vs}))")
