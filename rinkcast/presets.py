"""Fixed vocabularies and declared schemas of the skater forecasting workload."""

from __future__ import annotations

from pyspark.sql import types as T

# Game situations of the situational feed; 'all' is the subtotal of the others.
SITUATIONS = ["all", "5on5", "5on4", "4on5", "other"]

# The 82 metric columns of the situational feed, in the provider's order and spelling.
METRICS = [
    "icetime", "I_F_goals", "I_F_primaryAssists", "I_F_secondaryAssists", "I_F_shotsOnGoal",
    "I_F_missedShots", "I_F_blockedShotAttempts", "I_F_rebounds", "I_F_reboundGoals", "penalties",
    "I_F_hits", "I_F_takeaways", "I_F_giveaways", "I_F_lowDangerShots", "I_F_mediumDangerShots",
    "I_F_highDangerShots", "I_F_lowDangerGoals", "I_F_mediumDangerGoals", "I_F_highDangerGoals",
    "shotsBlockedByPlayer", "shifts", "OnIce_F_goals", "OnIce_A_goals", "I_F_points",
    "I_F_shotAttempts", "I_F_penalityMinutes", "faceoffsWon", "faceoffsLost", "I_F_xGoals",
    "I_F_flurryAdjustedxGoals", "OnIce_F_xGoals", "OnIce_A_xGoals", "gameScore",
    "onIce_xGoalsPercentage", "offIce_xGoalsPercentage", "onIce_corsiPercentage",
    "offIce_corsiPercentage", "I_F_xOnGoal", "I_F_xRebounds", "I_F_xFreeze", "I_F_xPlayStopped",
    "I_F_xPlayContinuedInZone", "I_F_xPlayContinuedOutsideZone", "I_F_scoreVenueAdjustedxGoals",
    "I_F_flurryScoreVenueAdjustedxGoals", "I_F_lowDangerxGoals", "I_F_mediumDangerxGoals",
    "I_F_highDangerxGoals", "I_F_scoreAdjustedShotsAttempts",
    "I_F_scoreAdjustedUnblockedShotAttempts", "I_F_xGoalsFromxReboundsOfShots",
    "I_F_xGoalsFromActualReboundsOfShots", "I_F_reboundxGoals", "I_F_xGoals_with_earned_rebounds",
    "I_F_xGoals_with_earned_rebounds_scoreAdjusted",
    "I_F_xGoals_with_earned_rebounds_scoreFlurryAdjusted", "timeOnBench", "OnIce_F_xOnGoal",
    "OnIce_F_flurryAdjustedxGoals", "OnIce_F_scoreVenueAdjustedxGoals",
    "OnIce_F_flurryScoreVenueAdjustedxGoals", "OnIce_F_lowDangerxGoals",
    "OnIce_F_mediumDangerxGoals", "OnIce_F_highDangerxGoals", "OnIce_F_scoreAdjustedShotsAttempts",
    "OnIce_F_reboundxGoals", "OnIce_F_xGoals_with_earned_rebounds", "OnIce_A_xOnGoal",
    "OnIce_A_flurryAdjustedxGoals", "OnIce_A_scoreVenueAdjustedxGoals",
    "OnIce_A_flurryScoreVenueAdjustedxGoals", "OnIce_A_lowDangerxGoals",
    "OnIce_A_mediumDangerxGoals", "OnIce_A_highDangerxGoals", "OnIce_A_scoreAdjustedShotsAttempts",
    "OnIce_A_reboundxGoals", "OnIce_A_xGoals_with_earned_rebounds", "OffIce_F_xGoals",
    "OffIce_A_xGoals", "xGoalsForAfterShifts", "xGoalsAgainstAfterShifts", "corsiForAfterShifts",
]

# Old or variant team codes and the current code each stands for.
TEAM_ALIASES = {
    "ANH": "ANA", "ARI": "UTA", "ATL": "WPG", "CLS": "CBJ", "L.A": "LAK", "LA": "LAK",
    "MON": "MTL", "N.J": "NJD", "NJ": "NJD", "S.J": "SJS", "SJ": "SJS", "T.B": "TBL",
    "TB": "TBL", "WAS": "WSH",
}

# The name-keyed ingest recodes only this one relocation.
NAME_KEY_TEAM_ALIASES = {"ARI": "UTA"}

# Scoring statistics of the weight presets, in preset order.
SCORING_STATISTICS = [
    "Goals", "Assists", "+/-", "PIM", "PP_Goals", "PP_Assists", "SH_Goals", "SH_Assists",
    "Faceoffs_Won", "Faceoffs_Lost", "Hits", "Blocked_Shots",
]

# Statistic name in a preset -> column name in the scored tables.
STATISTIC_COLUMNS = {s: ("Plus_Minus" if s == "+/-" else s) for s in SCORING_STATISTICS}

# Where the season panel takes each statistic from: the pivoted situational row
# ('all' subtotal) or the linked box-score row.
PANEL_STATISTIC_SOURCES = {
    "Goals": "all_I_F_goals",
    "Assists": "Assists",
    "Plus_Minus": "Plus_Minus",
    "PIM": "all_I_F_penalityMinutes",
    "PP_Goals": "PP_Goals",
    "PP_Assists": "PP_Assists",
    "SH_Goals": "SH_Goals",
    "SH_Assists": "SH_Assists",
    "Faceoffs_Won": "all_faceoffsWon",
    "Faceoffs_Lost": "all_faceoffsLost",
    "Hits": "all_I_F_hits",
    "Blocked_Shots": "all_shotsBlockedByPlayer",
}

# Where the name-keyed panel takes each statistic from (box fields, situational faceoffs).
NAME_PANEL_STATISTIC_SOURCES = {
    "Goals": "g", "Assists": "a", "Plus_Minus": "plus_minus", "PIM": "pim",
    "PP_Goals": "pp_g", "PP_Assists": "pp_a", "SH_Goals": "sh_g", "SH_Assists": "sh_a",
    "Hits": "hits", "Blocked_Shots": "blk",
    "Faceoffs_Won": "faceoffsWon", "Faceoffs_Lost": "faceoffsLost",
}

# Box-score fields in file order: name, team, position, then 14 integers.
BOX_FIELDS = [
    "player_name", "team", "pos", "games", "g", "a", "pts", "plus_minus", "pim", "sog", "gwg",
    "pp_g", "pp_a", "sh_g", "sh_a", "hits", "blk",
]
BOX_INT_FIELDS = BOX_FIELDS[3:]

SITUATIONAL_SCHEMA = T.StructType(
    [
        T.StructField("playerId", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("situation", T.StringType()),
        T.StructField("games_played", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in METRICS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BOXSCORE_RAW_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RANKED_LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("edition", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("entry", T.StringType()),
])

ENSEMBLE_MEMBERS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("target_season", T.IntegerType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("member", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("seed", T.LongType()),
    T.StructField("n_train_rows", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

MEMBER_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("member", T.IntegerType()),
    T.StructField("playerId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])

SCORING_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("statistic", T.StringType()),
    T.StructField("weight", T.DecimalType(6, 2)),
])

TABLE_SCHEMAS = {
    "skater_situations": SITUATIONAL_SCHEMA,
    "boxscore_raw": BOXSCORE_RAW_SCHEMA,
    "ranked_lists": RANKED_LISTS_SCHEMA,
    "ensemble_members": ENSEMBLE_MEMBERS_SCHEMA,
    "member_predictions": MEMBER_PREDICTIONS_SCHEMA,
    "scoring_weights": SCORING_WEIGHTS_SCHEMA,
}
