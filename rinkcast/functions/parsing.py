"""Parsing of delimited box-score lines and ranked-list entries, as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkcast.functions.columns import col_, strip_ws

# Spark's CSV parser makes room for this many fields and fails beyond them.
MAX_FIELDS = 20_480
CSV_LINE = {"mode": "PERMISSIVE", "escape": '"', "lineSep": "\n", "maxColumns": str(MAX_FIELDS),
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_INTEGER = r"^[+-]?[0-9]+\z"
_OPTIONAL_INTEGER = r"^([+-]?[0-9]+)?\z"

# Outside-list entry: '12. Name, TEAM (C3)'. Groups: rank, name, team, position, position rank.
RANKED_ENTRY_PATTERN = r"^([0-9]+)\. *(.+?), *([A-Za-z.]{2,}) *\(([A-Za-z]+)([0-9]+)\)$"


def strip_one_cr(c: str | Column) -> Column:
    """Remove exactly one trailing carriage return."""
    column = col_(c)
    return F.when(column.endswith("\r"),
                  column.substr(F.lit(1), F.length(column) - F.lit(1))).otherwise(column)


def csv_record(c: str | Column, names: list[str]) -> Column:
    """Parse one CSV line into text fields ``names`` by position; NULL if it has more or fewer fields.

    Quoted fields may hold commas, and a doubled quote inside stands for one.
    The text has no line feed. A line with ``MAX_FIELDS`` commas or more is
    not parsed and gives NULL, wherever the commas stand.
    """
    line = col_(c)
    parsed = F.from_csv(line, ", ".join(f"`{n}` STRING" for n in [*names, "_malformed"]),
                        {**CSV_LINE, "columnNameOfCorruptRecord": "_malformed"})
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    return F.when(commas < MAX_FIELDS, parsed)


def is_integer(c: Column) -> Column:
    return c.rlike(_INTEGER)


def is_optional_integer(c: Column) -> Column:
    return c.rlike(_OPTIONAL_INTEGER)


def to_long(c: Column) -> Column:
    """Integer text to bigint; empty text to NULL."""
    return F.when(c == "", F.lit(None).cast("long")).otherwise(c.try_cast("long"))


def ranked_entry_parts(value: str | Column, strict: bool = False) -> dict[str, Column]:
    """rank, name, team, position and position rank of an outside-list entry.

    All parts are NULL when the value does not match; with ``strict`` a team
    that is not wholly upper case counts as no match.
    """
    v = col_(value)
    matched = v.rlike(RANKED_ENTRY_PATTERN)
    team = F.regexp_extract(v, RANKED_ENTRY_PATTERN, 3)
    if strict:
        matched = matched & (team == F.upper(team))

    def grp(i: int) -> Column:
        return F.when(matched, F.regexp_extract(v, RANKED_ENTRY_PATTERN, i))

    return {
        "list_rank": grp(1).try_cast("int"),
        "player_name": F.when(matched, strip_ws(F.regexp_extract(v, RANKED_ENTRY_PATTERN, 2))),
        "team": grp(3),
        "pos": grp(4),
        "pos_rank": grp(5).try_cast("int"),
    }
