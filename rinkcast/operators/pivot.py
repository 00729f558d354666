"""Long-to-wide pivot of the situational feed: one row per player-season.

The pivot gathers each player-season's (at most five) situation rows into one
map ``situation -> metric array`` with a single small aggregate, then reads
the wide ``{situation}_{metric}`` columns out of that map. Compared with one
``max(when(...))`` aggregate per cell (410 of them), the aggregation buffer and
generated code stay small, and Catalyst still prunes wide columns nobody reads.
The feed arrives hash-partitioned by player-season from the latest-delivery
window, so de-duplication and pivot add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.columns import map_of_columns, q, sql_str
from rinkcast.operators.deliveries import latest_delivery
from rinkcast.presets import METRICS, SITUATIONS
from rinkcast.sources.situational import nan_metrics_to_null

PIVOT_KEYS = ["playerId", "season", "name", "team", "position", "games_played"]
WIDE_METRICS = [f"{s}_{m}" for s in SITUATIONS for m in METRICS]


def pivot_by_situation(rows: DataFrame) -> DataFrame:
    """PIVOT_KEYS plus ``_by_sit map<situation, array<double>>`` (metrics in METRICS order).

    Rows whose situation is not one of the five are ignored; identical rows
    count once; a cell filled by two different rows fails the job. The check
    is folded into ``playerId`` so column pruning can never drop it.
    """
    long = nan_metrics_to_null(rows.filter(F.col("situation").isin(SITUATIONS)))
    # collect_set keeps identical rows once; at most a few rows per player-season.
    metrics = ", ".join(q(m) for m in METRICS)
    entries = F.expr(f"collect_set(struct(situation, array({metrics}) AS m))")
    grouped = long.groupBy(*PIVOT_KEYS).agg(entries.alias("_e"))
    sits = F.transform("_e", lambda x: x["situation"])
    conflict = F.size(F.array_distinct(sits)) != F.size(sits)
    checked = F.when(conflict, F.raise_error(F.concat(
        F.lit("pivot cell filled twice for playerId "), F.col("playerId").cast("string"),
        F.lit(" season "), F.col("season").cast("string")))).otherwise(F.col("playerId"))
    return grouped.select(checked.cast("long").alias("playerId"), *PIVOT_KEYS[1:],
                          F.map_from_entries("_e").alias("_by_sit"))


def cell_exprs(situations: list[str], metrics: list[str] | None = None) -> list[str]:
    """SQL expressions reading ``{situation}_{metric}`` out of ``_by_sit``."""
    wanted = list(metrics or METRICS)
    index = {m: i for i, m in enumerate(METRICS)}
    return [f"get(_by_sit[{sql_str(s)}], {index[m]}) AS {q(s + '_' + m)}"
            for s in situations for m in wanted]


def wide_columns(by_sit: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Expand ``_by_sit`` into ``{situation}_{metric}`` double columns."""
    return by_sit.selectExpr(*[q(k) for k in PIVOT_KEYS], *cell_exprs(SITUATIONS, metrics))


def pivot_rows(rows: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Wide pivot of already-selected long rows."""
    return wide_columns(pivot_by_situation(rows), metrics)


def pivot_latest(situational: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Pivot of each player-season's latest delivery (the wide season table)."""
    return pivot_rows(latest_delivery(situational), metrics)


def latest_totals(situational: DataFrame, metrics: list[str]) -> DataFrame:
    """PIVOT_KEYS and ``all_{metric}`` of the latest delivery's 'all' rows: the pivot for jobs that need no more.

    The scan reads only these metrics and the join moves only these columns. A
    player-season whose latest delivery has no 'all' row is missing.
    """
    rows = latest_delivery(situational).filter(F.col("situation") == "all")
    return rows.select(*PIVOT_KEYS, *[F.nanvl(m, F.lit(None).cast("double")).alias(f"all_{m}")
                                      for m in metrics]).dropDuplicates()


def season_totals(situational: DataFrame, metrics: list[str]) -> DataFrame:
    """As ``latest_totals``, but a player-season without an 'all' row stays, with NULL metrics."""
    rows = latest_delivery(situational).filter(F.col("situation").isin(SITUATIONS))
    return rows.groupBy(*PIVOT_KEYS).agg(*[
        F.max(F.when(F.col("situation") == "all", F.nanvl(m, F.lit(None).cast("double")))).alias(f"all_{m}")
        for m in metrics])


def cell_values() -> str:
    """SQL of all cells of ``_by_sit`` as one array, in the order of ``WIDE_METRICS``."""
    nulls = f"array_repeat(CAST(NULL AS DOUBLE), {len(METRICS)})"
    values = ", ".join(f"coalesce(_by_sit[{sql_str(s)}], {nulls})" for s in SITUATIONS)
    return f"flatten(array({values}))"


def cells_from_by_sit(by_sit: DataFrame) -> DataFrame:
    """``cells map<string,double>`` with all 410 keys straight from ``_by_sit``."""
    keys = ", ".join(sql_str(k) for k in WIDE_METRICS)
    return by_sit.select(*PIVOT_KEYS, F.expr(f"map_from_arrays(array({keys}), {cell_values()})").alias("cells"))


def with_cells_map(wide: DataFrame) -> DataFrame:
    """Fold the 410 wide columns into ``cells map<string,double>``."""
    return wide.select(*PIVOT_KEYS, map_of_columns(WIDE_METRICS, WIDE_METRICS).alias("cells"))
