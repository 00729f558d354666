"""Feature layout shared by training and scoring.

A window of k seasons becomes one vector: first games played and the twelve
statistics of every slot (oldest first, suffixes none, _1, _2), then 0/1
indicators of team and position over a vocabulary frozen when the training data
is built. Missing numbers are 0. The layout follows from horizon and vocabulary
alone, so training and scoring rows share it. playerId, season, name and past
fantasy points are never features.

A vector stores its non-zero values where that is shorter. A row thus costs the
same with thirty teams as with thousands, and no team is ever a column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.functions.columns import q, sql_str
from rinkcast.operators.windows import slot_suffix

NUMERIC_SLOT_COLUMNS = ["games_played", "Goals", "Assists", "Plus_Minus", "PIM", "PP_Goals",
                        "PP_Assists", "SH_Goals", "SH_Assists", "Faceoffs_Won", "Faceoffs_Lost",
                        "Hits", "Blocked_Shots"]
CATEGORICAL_SLOT_COLUMNS = ["team", "position"]


@dataclass(frozen=True)
class Vocabulary:
    """Frozen category levels of the indicator columns."""
    levels: dict[str, tuple[str, ...]]

    def to_dict(self) -> dict[str, list[str]]:
        return {k: list(v) for k, v in self.levels.items()}

    @staticmethod
    def from_dict(d: dict[str, list[str]]) -> "Vocabulary":
        return Vocabulary({k: tuple(v) for k, v in d.items()})


def fit_vocabulary(panel: DataFrame, columns: list[str] = CATEGORICAL_SLOT_COLUMNS) -> Vocabulary:
    """Distinct non-NULL values of each categorical column, in order.

    Each level becomes a column, so the levels are part of the schema and as few
    as a table can have columns.
    """
    sets = panel.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return Vocabulary({c: tuple(sets[c]) for c in columns})


def one_hot_exprs(vocab: Vocabulary, suffix: str = "") -> list[str]:
    """``{column}_{level}{suffix}`` = 1 when equal, else 0 (NULL and unseen values give 0)."""
    out = []
    for c, levels in vocab.levels.items():
        for v in levels:
            out.append(f"CAST(coalesce({q(c + suffix)} = {sql_str(v)}, false) AS INT) "
                       f"AS {q(c + '_' + v + suffix)}")
    return out


def one_hot(df: DataFrame, vocab: Vocabulary, drop: tuple[str, ...] = ("name",)) -> DataFrame:
    """Replace categorical columns by indicators and drop ``drop`` columns."""
    keep = [q(c) for c in df.columns if c not in vocab.levels and c not in drop]
    return df.selectExpr(*keep, *one_hot_exprs(vocab))


def feature_names(horizon: int, vocab: Vocabulary) -> list[str]:
    """What each place of a horizon's feature vector holds."""
    slots = [slot_suffix(s) for s in range(horizon)]
    return [c + s for s in slots for c in NUMERIC_SLOT_COLUMNS] + [
        f"{c}_{v}{s}" for s in slots for c, levels in sorted(vocab.levels.items()) for v in levels]


def feature_vectors(windows: DataFrame, horizon: int, vocab: Vocabulary, keep: list[str],
                    arrays: dict[str, int] | None = None) -> DataFrame:
    """``keep`` columns plus ``features``, a vector with the places of ``feature_names``.

    Missing and unknown categories set no indicator. ``arrays`` names array
    columns with their lengths; their values follow slot by slot, NULLs as 0.
    """
    slots = [slot_suffix(s) for s in range(horizon)]
    numbers = [c + s for s in slots for c in NUMERIC_SLOT_COLUMNS]
    levels = {c + s: list(known) for s in slots for c, known in sorted(vocab.levels.items()) if known}
    lengths = {a + s: n for s in slots for a, n in (arrays or {}).items()}
    rows = windows.select(
        *keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_in_{c}") for c in numbers],
        *[F.col(c).alias(f"_level_{c}") for c in levels],
        *[array_to_vector(F.transform(c, lambda v: F.coalesce(v, F.lit(0.0)))).alias(f"_in_{c}") for c in lengths])
    if levels:
        places, indicators = [f"_place_{c}" for c in levels], [f"_in_{c}" for c in levels]
        # Missing and unknown values share one further place, which the encoder leaves out.
        for c, known in levels.items():
            rows = StringIndexerModel.from_labels(known, f"_level_{c}", f"_place_{c}", handleInvalid="keep").transform(rows)
        rows = OneHotEncoder(inputCols=places, outputCols=indicators).fit(rows).transform(rows)
    for c, n in lengths.items():
        rows = VectorSizeHint(inputCol=f"_in_{c}", size=n).transform(rows)
    together = VectorAssembler(inputCols=[f"_in_{c}" for c in [*numbers, *levels, *lengths]],
                               outputCol="features", handleInvalid="keep")
    return together.transform(rows).select(*keep, "features")


def as_vector(df: DataFrame, column: str) -> Column:
    """A features column as a vector, whether it holds vectors or ``array<double>``."""
    return F.col(column) if isinstance(df.schema[column].dataType, VectorUDT) else array_to_vector(F.col(column))


def stored_places(vector: Column) -> Column:
    """A vector's stored places and their values, as ``struct<places array<int>, values array<double>>``."""
    parts = F.unwrap_udt(vector)
    every = F.transform(parts["values"], lambda _, i: i)
    return F.struct(F.coalesce(parts["indices"], every).alias("places"), parts["values"].alias("values"))


def full_rows(places: pd.Series, values: pd.Series, width: int) -> np.ndarray:
    """Rows of ``width`` features from the stored places and values of their vectors."""
    out = np.zeros((len(values), width))
    if len(out):
        row = np.repeat(np.arange(len(out)), [len(v) for v in values])
        out[row, np.concatenate(list(places)).astype(int)] = np.concatenate(list(values))
    return out
