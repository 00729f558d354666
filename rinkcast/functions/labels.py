"""Keys and display labels built from player columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkcast.functions.columns import col_


def composite_key(name: str | Column, team: str | Column) -> Column:
    """``name-team``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(col_(name), F.lit("-"), col_(team))


def display_label(*parts: str | Column) -> Column:
    """Parts joined by '_', a NULL part written as 'nan', characters unchanged."""
    return F.concat_ws("_", *[F.coalesce(col_(p).cast("string"), F.lit("nan")) for p in parts])
