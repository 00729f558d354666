"""Jobs over the two raw feeds: reading, validation, pivot, links and scores."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkcast.functions.columns import recode
from rinkcast.functions.scoring import preset_weights
from rinkcast.functions.scoring import weighted_score as score_column
from rinkcast.operators.deliveries import (DELIVERED_ROW, late_rows, latest_delivery,
                                           situational_rejections)
from rinkcast.operators.encoding import encode, fit_codes
from rinkcast.operators.link import (BOX_PROJECTION, BOX_RENAMES, box_link_side,
                                     fingerprint_pairs,
                                     fingerprint_unmatched, name_key_box,
                                     name_key_situational, name_team_pairs, project_columns,
                                     rename_columns)
from rinkcast.functions.columns import q
from rinkcast.operators.pivot import (PIVOT_KEYS, WIDE_METRICS, cell_exprs, cells_from_by_sit,
                                      latest_totals, pivot_by_situation, season_totals,
                                      with_cells_map)
from rinkcast.presets import (BOX_FIELDS, METRICS, NAME_PANEL_STATISTIC_SOURCES, PANEL_STATISTIC_SOURCES,
                              SITUATIONS, TEAM_ALIASES)
from rinkcast.session import scratch_path
from rinkcast.sources.boxscore import (classify_lines, parse_boxscore, read_boxscore_lines,
                                       season_from_file_name)
from rinkcast.sources.situational import (KEY_COLUMNS, nan_metrics_to_null, read_situational,
                                          with_metrics_map)
from rinkcast.sources.tables import read_table

# ---------------------------------------------------------------- reading


def read_situational_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The situational feed with its declared schema; NaN metrics read as NULL."""
    return with_metrics_map(nan_metrics_to_null(read_situational(spark, tables_dir)))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each feed's validation rejects, per feed, season and reason."""
    situ = (situational_rejections(read_situational(spark, tables_dir))
            .filter(F.col("reason").isNotNull())
            .select("playerId", "season", "situation", "loaded_at", "reason").dropDuplicates()
            .select(F.lit("situational").alias("feed"), "season", "reason"))
    box = (classify_lines(read_boxscore_lines(spark, tables_dir))
           .filter(F.col("_kind").isin("field_count", "not_integer"))
           .select(F.lit("boxscore").alias("feed"), season_from_file_name().alias("season"),
                   F.col("_kind").alias("reason")))
    return situ.unionByName(box).groupBy("feed", "season", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"))


def read_boxscore_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed box-score rows: banner and header skipped, season from the file name."""
    return parse_boxscore(read_boxscore_lines(spark, tables_dir))


def situational_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The situational feed written as headed CSV per season and read back in one scan."""
    from rinkcast.sources.files import read_situational_csv, write_situational_csv
    out = scratch_path(spark, "situational-csv")
    write_situational_csv(read_situational(spark, tables_dir), out)
    return with_metrics_map(read_situational_csv(spark, out, scratch_path(spark, "situational-csv-quarantine")))


def boxscore_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-score lines written as the delivered text files, read back and parsed by position."""
    from rinkcast.sources.files import read_box_files, write_box_files
    out = scratch_path(spark, "boxscore-files")
    write_box_files(read_boxscore_lines(spark, tables_dir), out)
    return parse_boxscore(read_box_files(spark, out))


def validate_situational_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every situational row; write the clean feed and the quarantine.

    Both tables are written by one job, partitioned by ``status``; the
    quarantine is returned, one row per distinct rejected row.
    """
    _, quarantine = write_validated_feed(spark, read_situational(spark, tables_dir),
                                         scratch_path(spark, "situational-validated"))
    return (quarantine.select("playerId", "season", "situation", "loaded_at", "reason")
            .dropDuplicates())


def write_validated_feed(spark: SparkSession, feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Check every row once and write the clean feed and the quarantine (with reason).

    Both tables come from one job, as ``status=clean`` and ``status=quarantine``
    folders of ``out_dir``; returns them read back.
    """
    checked = situational_rejections(feed)
    (checked.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("status").parquet(out_dir))
    stored = spark.read.parquet(out_dir)
    clean = stored.filter(F.col("status") == "clean").drop("status", "reason")
    quarantine = stored.filter(F.col("status") == "quarantine").drop("status")
    return clean, quarantine


def validate_boxscore_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write box-score lines that are not banner, header, blank or data to a quarantine table."""
    classified = classify_lines(read_boxscore_lines(spark, tables_dir))
    rejected = (classified.filter(F.col("_kind").isin("field_count", "not_integer"))
                .select("file_name", "line_no", "line", F.col("_kind").alias("reason")))
    out = scratch_path(spark, "boxscore-quarantine")
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def project_boxscore_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box-score columns the season link and score need, plus file position."""
    return project_columns(read_boxscore_feed(spark, tables_dir), BOX_PROJECTION,
                           ["file_name", "line_no"])


def rename_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected box-score columns under the situational side's link and score names."""
    return rename_columns(project_boxscore_columns(spark, tables_dir), BOX_RENAMES)


def filter_all_situation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Situational rows of the 'all' situation, every delivery and repeat kept."""
    rows = read_situational(spark, tables_dir).filter(F.col("situation") == "all")
    return with_metrics_map(nan_metrics_to_null(rows))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The situational feed without fully identical rows (NaN kept, NaN equal to NaN)."""
    return with_metrics_map(read_situational(spark, tables_dir).dropDuplicates())


def recode_team_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw team code of both feeds, its recoded value and its row count."""
    situ = read_situational(spark, tables_dir).select(
        F.lit("situational").alias("feed"), F.col("team").alias("team_raw"))
    box = read_boxscore_feed(spark, tables_dir).select(
        F.lit("boxscore").alias("feed"), F.col("team").alias("team_raw"))
    counts = situ.unionByName(box).groupBy("feed", "team_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("feed", "team_raw", recode("team_raw", TEAM_ALIASES).alias("team"), "n_rows")


# ---------------------------------------------------------------- pivot


def pivot_situations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per player-season of its latest delivery; fails on a doubly filled cell."""
    return cells_from_by_sit(pivot_by_situation(latest_delivery(read_situational(spark, tables_dir))))


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-season pivots, each holding only its season's situations, stacked by name.

    The situation map of every player-season is stored once, partitioned by season;
    each season's table then reads its own files and projects only the situations present in that
    season, and the tables are stacked by column name, absent columns NULL.
    """
    situ = read_situational(spark, tables_dir)
    stored = scratch_path(spark, "season-pivots")
    pivots = pivot_by_situation(latest_delivery(situ))
    pivots.write.partitionBy("season").parquet(stored)
    by_sit = spark.read.schema(pivots.schema).parquet(stored)
    present = (by_sit.select("season", F.explode(F.map_keys("_by_sit")).alias("situation"))
               .distinct().collect())
    by_season: dict[int, set[str]] = {}
    for r in present:
        by_season.setdefault(r["season"], set()).add(r["situation"])
    tables = []
    for season in sorted(by_season):
        sits = [s for s in SITUATIONS if s in by_season[season]]
        tables.append(by_sit.filter(F.col("season") == season)
                      .selectExpr(*[q(k) for k in PIVOT_KEYS], *cell_exprs(sits)))
    if not tables:
        return cells_from_by_sit(by_sit)
    stacked = tables[0]
    for t in tables[1:]:
        stacked = stacked.unionByName(t, allowMissingColumns=True)
    missing = [c for c in WIDE_METRICS if c not in stacked.columns]
    stacked = stacked.selectExpr("*", *[f"CAST(NULL AS DOUBLE) AS {q(c)}" for c in missing])
    return with_cells_map(stacked)


def pivot_cell_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot cells delivered more than once, with how many metrics the last delivery changed."""
    situ = read_situational(spark, tables_dir)
    metrics = F.expr("struct(" + ", ".join(q(m) for m in METRICS) + ")")
    agg = situ.groupBy("playerId", "season", "situation").agg(
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(metrics, F.col("loaded_at")).alias("_first"),
        F.max_by(metrics, F.col("loaded_at")).alias("_last"),
    ).filter(F.col("n_versions") >= 2)
    changed = F.expr(" + ".join(
        f"CASE WHEN _first.{q(m)} <=> _last.{q(m)} THEN 0 ELSE 1 END" for m in METRICS))
    return agg.select("playerId", "season", "situation", "n_versions", "first_loaded_at",
                      "last_loaded_at", changed.cast("int").alias("n_changed_metrics"))


def duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by two or more player ids in one season (exact comparison)."""
    rows = (read_situational(spark, tables_dir).filter(F.col("situation").isin(SITUATIONS))
            .dropDuplicates(DELIVERED_ROW))
    return (rows.groupBy("season", "name")
            .agg(F.count_distinct("playerId").alias("n_players"), F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_players") >= 2))


def feed_coverage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, players in the latest delivery and late rows per season and situation."""
    rows = late_rows(read_situational(spark, tables_dir))
    return rows.groupBy("season", "situation").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("_is_latest"), F.col("playerId"))).alias("n_players"),
        F.count(F.when(~F.col("_is_latest"), F.lit(1))).alias("n_late_rows"),
    )


# ---------------------------------------------------------------- links


LINK_METRICS = ["I_F_shotsOnGoal", "I_F_hits"]
PANEL_METRICS = sorted({*LINK_METRICS} | {
    source.removeprefix("all_") for source in PANEL_STATISTIC_SOURCES.values() if source.startswith("all_")})


def fingerprint_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide situational rows linked to the box rows they fingerprint-match."""
    box = box_link_side(read_boxscore_feed(spark, tables_dir))
    # A row links on its totals, so player-seasons without an 'all' row cannot be missed here.
    return fingerprint_pairs(latest_totals(read_situational(spark, tables_dir), PANEL_METRICS), box)


def fingerprint_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked pairs of the two feeds, box statistics under their scoring names."""
    return fingerprint_link(spark, tables_dir).select(
        "playerId", "season", "name", "games_played", "all_I_F_shotsOnGoal", "all_I_F_hits",
        "file_name", "line_no", "Assists", "Plus_Minus", "PP_Goals", "PP_Assists",
        "SH_Goals", "SH_Assists")


def unmatched_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of either feed that the fingerprint link leaves without a partner."""
    box = box_link_side(read_boxscore_feed(spark, tables_dir))
    situ, boxu = fingerprint_unmatched(season_totals(read_situational(spark, tables_dir), LINK_METRICS), box)
    s = situ.select(F.lit("situational").alias("feed"), "season", "playerId",
                    F.lit(None).cast("string").alias("file_name"),
                    F.lit(None).cast("int").alias("line_no"), "name",
                    F.col("games_played").cast("long").alias("games"),
                    F.col("all_I_F_shotsOnGoal").alias("sog"), F.col("all_I_F_hits").alias("hits"))
    b = boxu.select(F.lit("boxscore").alias("feed"), "season",
                    F.lit(None).cast("long").alias("playerId"), "file_name", "line_no", "name",
                    "games", "sog", "hits")
    return s.unionByName(b)


def feed_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: rows of each side, linked pairs and rows left unmatched."""
    box = box_link_side(read_boxscore_feed(spark, tables_dir))
    wide = season_totals(read_situational(spark, tables_dir), LINK_METRICS)
    pairs = fingerprint_pairs(wide, box)
    situ_u, box_u = fingerprint_unmatched(wide, box)

    def tally(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy("season").agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(label))

    parts = [tally(wide, "n_situational"), tally(box, "n_boxscore"), tally(pairs, "n_pairs"),
             tally(situ_u, "n_situational_unmatched"), tally(box_u, "n_boxscore_unmatched")]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    labels = ["n_situational", "n_boxscore", "n_pairs", "n_situational_unmatched",
              "n_boxscore_unmatched"]
    return stacked.groupBy("season").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == lb, F.col("n"))), F.lit(0)).cast("long").alias(lb)
          for lb in labels])


def name_team_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    situ = name_key_situational(read_situational(spark, tables_dir))
    box = name_key_box(read_boxscore_feed(spark, tables_dir))
    return name_team_pairs(situ, box)


def name_team_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of the feeds linked on season and the name-team key."""
    return name_team_link(spark, tables_dir)


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-team key of every row of both name-keyed sides."""
    situ = name_key_situational(read_situational(spark, tables_dir)).select(
        F.lit("situational").alias("feed"), "season", "playerId",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"), "key")
    box = name_key_box(read_boxscore_feed(spark, tables_dir)).select(
        F.lit("boxscore").alias("feed"), "season", F.lit(None).cast("long").alias("playerId"),
        "file_name", "line_no", "key")
    return situ.unionByName(box)


# ---------------------------------------------------------------- scores


def weights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_weights")


def with_fantasy_points(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the twelve statistics under their names and the preset-v2 score."""
    named = pairs.withColumns({stat: F.col(src) for stat, src in PANEL_STATISTIC_SOURCES.items()
                               if stat != src})
    return named.withColumn("Fantasy_Points", score_column(preset_weights(weights, "v2"), named.columns))


def scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint pairs with the twelve statistics named and scored by preset v2."""
    return with_fantasy_points(fingerprint_link(spark, tables_dir), weights_table(spark, tables_dir))


def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preset-v2 fantasy points of every linked player-season; a missing value gives NULL."""
    return scored_pairs(spark, tables_dir).select("playerId", "season", "file_name", "line_no",
                                                   "Fantasy_Points")


def legacy_weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy eight-statistic score of every box row whose terms are all present."""
    box = read_boxscore_feed(spark, tables_dir)
    named = box.withColumns({stat: F.col(src) for stat, src in NAME_PANEL_STATISTIC_SOURCES.items()
                             if src in box.columns})
    weights = preset_weights(weights_table(spark, tables_dir), "legacy")
    scored = named.withColumn("Fantasy_Points", score_column(weights, named.columns))
    return (scored.filter(F.col("Fantasy_Points").isNotNull())
            .select("file_name", "line_no", "season", "player_name", "Fantasy_Points"))


def truncated_scored_pairs(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Name-team pairs with the v1 score over truncated statistics and a term check."""
    named = pairs.withColumns({stat: F.col(src) for stat, src in NAME_PANEL_STATISTIC_SOURCES.items()})
    weights = preset_weights(weights, "v1")
    terms = [c for c in weights if c in named.columns]
    complete = F.lit(True)
    for t in terms:
        complete = complete & F.col(t).isNotNull()
    return (named.withColumn("Fantasy_Points",
                             score_column(weights, named.columns, truncate=True, skip_missing=True))
            .withColumn("_complete", complete))


def _truncated_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = truncated_scored_pairs(name_team_link(spark, tables_dir), weights_table(spark, tables_dir))
    out = scratch_path(spark, "name-pairs")
    (scored.withColumn("status", F.when(F.col("_complete"), "clean").otherwise("quarantine"))
     .drop("_complete").write.mode("overwrite").partitionBy("status").parquet(out))
    return spark.read.parquet(out).filter(F.col("status") == "clean").drop("status")


def weighted_score_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 score of name-team pairs over statistics truncated toward zero.

    Pairs with a missing term are written to a quarantine table and left out.
    """
    return _truncated_with_quarantine(spark, tables_dir).select(
        "playerId", "season", "file_name", "line_no", "key", "Fantasy_Points")


NAME_PANEL_COLUMNS = ["season", "Name", "playerId", "Goals", "Assists", "Plus_Minus", "PIM",
                      "PP_Goals", "PP_Assists", "SH_Goals", "SH_Assists", "Faceoffs_Won",
                      "Faceoffs_Lost", "Hits", "Blocked_Shots", "Fantasy_Points"]


def season_panel_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-keyed season panel: scored name-team pairs, identical rows once."""
    pairs = _truncated_with_quarantine(spark, tables_dir)
    return pairs.withColumn("Name", F.col("key")).select(*NAME_PANEL_COLUMNS).dropDuplicates()


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode NFC form, for which Spark has no built-in function."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def recover_pairs(situational: DataFrame, box: DataFrame) -> DataFrame:
    """Rows of both sides that alone share a season, a number of games and a normalised name.

    Each side is reduced to one row per key before the join, so a name that many
    rows share is combined map-side and never multiplies.
    """
    def only_rows(side: DataFrame, games: str, label: str) -> DataFrame:
        keyed = side.select("season", F.col(games).cast("long").alias("_games"),
                            F.trim(composed("name")).alias("_name"), F.struct(*side.columns).alias(label))
        return (keyed.groupBy("season", "_games", "_name")
                .agg(F.count(F.lit(1)).alias("_n"), F.first(label).alias(label))
                .filter(F.col("_n") == 1).drop("_n"))

    return only_rows(situational, "games_played", "s").join(
        only_rows(box, "games", "b"), ["season", "_games", "_name"], "inner").select("s", "b")


def recover_unlinked_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player-seasons that the fingerprint link loses to a small disagreement, paired by name and scored."""
    box = box_link_side(read_boxscore_feed(spark, tables_dir))
    situ, boxu = fingerprint_unmatched(season_totals(read_situational(spark, tables_dir), PANEL_METRICS), box)
    pairs = recover_pairs(situ, boxu).select(
        "s.*", "b.file_name", "b.line_no", "b.Assists", "b.Plus_Minus", "b.PP_Goals", "b.PP_Assists",
        "b.SH_Goals", "b.SH_Assists", (F.col("s.name") != F.col("b.name")).alias("name_differs"),
        (F.col("b.sog") - F.col("s.all_I_F_shotsOnGoal")).alias("sog_gap"),
        (F.col("b.hits") - F.col("s.all_I_F_hits")).alias("hits_gap"))
    return with_fantasy_points(pairs, weights_table(spark, tables_dir)).select(
        "playerId", "season", "file_name", "line_no", "name", "name_differs", "sog_gap", "hits_gap",
        "Fantasy_Points")


def linked_fields(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The scored name-team pairs with every field of both feeds, and the names of these fields.

    ``_panel`` holds each pair's row of the name-keyed season panel.
    """
    situ = name_key_situational(nan_metrics_to_null(read_situational(spark, tables_dir)))
    box = name_key_box(read_boxscore_feed(spark, tables_dir))
    situ_fields = [*KEY_COLUMNS, *METRICS]
    pairs = name_team_pairs(
        situ.withColumn("_situ", F.struct(*[c for c in situ_fields if c != "name"])),
        box.withColumn("_box", F.struct(*[F.col(c).alias(f"box_{c}") for c in BOX_FIELDS[1:]])), ("_situ", "_box"))
    scored = truncated_scored_pairs(pairs, weights_table(spark, tables_dir)).filter("_complete")
    key = [F.col(c).alias(f"_{c}") for c in LINKED_ROW]
    fields = [c for c in situ_fields if c != "name"] + [f"box_{c}" for c in BOX_FIELDS[1:]]
    panel = F.struct(*[F.col("key").alias(c) if c == "Name" else F.col(c) for c in NAME_PANEL_COLUMNS])
    return scored.select(*key, panel.alias("_panel"), "_situ.*", "_box.*"), fields


LINKED_ROW = ["playerId", "season", "file_name", "line_no"]


def coded_linked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, ``_panel`` and ``codes`` of every pair of the name-keyed link.

    The fitted codes are kept as a table beside the result, so later rows can be
    encoded alike; values it lacks give -1.
    """
    rows, fields = linked_fields(spark, tables_dir)
    base = scratch_path(spark, "linked-rows")
    rows.write.parquet(f"{base}/rows")
    stored = spark.read.parquet(f"{base}/rows")
    fit_codes(stored, fields).write.parquet(f"{base}/codes")
    return encode(stored, spark.read.parquet(f"{base}/codes"), fields)


def encode_linked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the name-keyed link as an ordinal code, text included; the fitted codes are kept."""
    return coded_linked_rows(spark, tables_dir).select(*[F.col(f"_{c}").alias(c) for c in LINKED_ROW], "codes")
