"""Linking the two feeds, which share no id.

The fingerprint link matches on season, exact name, games played, shots on
goal and hits, so statistics tell namesakes apart and any disagreement drops
the player-season. The name-team link matches on the ``name-team`` key, as the
name-keyed ingest does. Both are plain inner equi-joins: Catalyst picks the
physical strategy (broadcast when a side is small at run time under AQE,
sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.columns import recode
from rinkcast.functions.labels import composite_key
from rinkcast.operators.deliveries import DELIVERED_ROW, latest_delivery
from rinkcast.presets import BOX_FIELDS, NAME_KEY_TEAM_ALIASES

# Box-score columns the link and the score need, and their names on the situational side.
BOX_PROJECTION = ["season", "player_name", "games", "sog", "hits", "plus_minus", "a",
                  "pp_g", "pp_a", "sh_g", "sh_a"]
BOX_RENAMES = {
    "player_name": "name", "games": "games_played", "sog": "all_I_F_shotsOnGoal",
    "hits": "all_I_F_hits", "a": "Assists", "plus_minus": "Plus_Minus", "pp_g": "PP_Goals",
    "pp_a": "PP_Assists", "sh_g": "SH_Goals", "sh_a": "SH_Assists",
}
LINK_KEYS = ["season", "name", "games_played", "all_I_F_shotsOnGoal", "all_I_F_hits"]


def project_columns(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Keep ``keep + columns``; a listed column absent from the input is an error."""
    wanted = list(keep or []) + list(columns)
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from input: {missing}")
    return df.select(*wanted)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename through ``mapping``; names absent from the input are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def distinct_box_rows(box: DataFrame) -> DataFrame:
    """Box rows equal in season and all 17 fields once, keeping the first file position."""
    first = F.min(F.struct("file_name", "line_no")).alias("_first")
    return (box.groupBy("season", *BOX_FIELDS).agg(first)
            .select("_first.file_name", "_first.line_no", "season", *BOX_FIELDS))


def box_link_side(box: DataFrame) -> DataFrame:
    """Projected and renamed box rows ready for the fingerprint link."""
    projected = project_columns(distinct_box_rows(box), BOX_PROJECTION, ["file_name", "line_no"])
    return rename_columns(projected, BOX_RENAMES)


def _link_condition(wide: DataFrame, box: DataFrame):
    return ((wide["season"] == box["_b_season"])
            & (wide["name"] == box["_b_name"])
            & (wide["games_played"].cast("long") == box["_b_games"])
            & (wide["all_I_F_shotsOnGoal"] == box["_b_sog"])
            & (wide["all_I_F_hits"] == box["_b_hits"]))


def _keyed_box(box_side: DataFrame) -> DataFrame:
    return (box_side
            .withColumn("_b_season", F.col("season"))
            .withColumn("_b_name", F.col("name"))
            .withColumn("_b_games", F.col("games_played").cast("long"))
            .withColumn("_b_sog", F.col("all_I_F_shotsOnGoal").cast("double"))
            .withColumn("_b_hits", F.col("all_I_F_hits").cast("double"))
            .drop(*LINK_KEYS))


def fingerprint_pairs(wide: DataFrame, box_side: DataFrame) -> DataFrame:
    """Inner link of the wide situational rows and the renamed box rows.

    Output: every column of ``wide`` plus the box columns ``file_name``,
    ``line_no``, ``Assists``, ``Plus_Minus``, ``PP_Goals``, ``PP_Assists``,
    ``SH_Goals`` and ``SH_Assists``. NULL keys never link.
    """
    keyed = _keyed_box(box_side)
    joined = wide.join(keyed, _link_condition(wide, keyed), "inner")
    return joined.drop("_b_season", "_b_name", "_b_games", "_b_sog", "_b_hits")


def fingerprint_unmatched(wide: DataFrame, box_side: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(situational rows, box rows) that link to nothing."""
    keyed = _keyed_box(box_side)
    situ = wide.join(keyed, _link_condition(wide, keyed), "left_anti")
    box = keyed.join(wide, _link_condition(wide, keyed), "left_anti")
    box = box.select("file_name", "line_no", F.col("_b_season").alias("season"),
                     F.col("_b_name").alias("name"), F.col("_b_games").alias("games"),
                     F.col("_b_sog").alias("sog"), F.col("_b_hits").alias("hits"),
                     "Assists", "Plus_Minus", "PP_Goals", "PP_Assists", "SH_Goals", "SH_Assists")
    return situ, box


def name_key_situational(situational: DataFrame) -> DataFrame:
    """'all' rows of each player-season's latest delivery, once, with the name-team key."""
    rows = latest_delivery(situational).filter(F.col("situation") == "all").dropDuplicates(DELIVERED_ROW)
    team = recode("team", NAME_KEY_TEAM_ALIASES)
    return rows.withColumn("team", team).withColumn("key", composite_key("name", "team"))


def name_key_box(box: DataFrame) -> DataFrame:
    """Every box data row (repeats kept) with the name-team key."""
    team = recode("team", NAME_KEY_TEAM_ALIASES)
    return box.withColumn("team", team).withColumn("key", composite_key("player_name", "team"))


def name_team_pairs(situ_keyed: DataFrame, box_keyed: DataFrame, carry: tuple[str, str] | None = None) -> DataFrame:
    """Pairs with equal season and equal non-NULL key.

    ``carry`` names one more column of each side to keep.
    """
    situ_more, box_more = ([carry[0]], [carry[1]]) if carry else ([], [])
    s = situ_keyed.select("season", "key", "playerId",
                          F.nanvl("faceoffsWon", F.lit(None).cast("double")).alias("faceoffsWon"),
                          F.nanvl("faceoffsLost", F.lit(None).cast("double")).alias("faceoffsLost"), *situ_more)
    b = box_keyed.select("season", "key", "file_name", "line_no", "g", "a", "plus_minus", "pim",
                         "pp_g", "pp_a", "sh_g", "sh_a", "hits", "blk", *box_more)
    return s.join(b, ["season", "key"], "inner").select(
        "season", "key", "playerId", "file_name", "line_no", "g", "a", "plus_minus", "pim",
        "pp_g", "pp_a", "sh_g", "sh_a", "hits", "blk", "faceoffsWon", "faceoffsLost", *situ_more, *box_more)
