"""Ordinal codes of mixed columns, revisions of stores, wide vocabularies and metric correlations, on made-up rows."""

from __future__ import annotations

import datetime
import os
import tempfile

import numpy as np

from rinkcast.operators.encoding import encode, fit_codes
from rinkcast.operators.features import fit_vocabulary
from rinkcast.plans.feeds import encode_linked_rows, linked_fields
from rinkcast.plans.predictions import read_prediction_store, write_prediction_store
from rinkcast.presets import MEMBER_PREDICTIONS_SCHEMA, METRICS, SITUATIONAL_SCHEMA
from rinkcast.streaming.ingest import SeasonTable


def test_codes_keep_large_ids_apart_and_order_text_by_code_point(spark):
    big = 2 ** 60
    rows = [(1, "KVR", big, 0.5), (2, "ANA", big + 1, float("nan")), (3, "", None, 2.0), (4, None, big, -1.0),
            (5, "kvr", big + 2, 0.5)]
    df = spark.createDataFrame(rows, "k int, team string, id long, x double")
    fields = ["team", "id", "x"]
    codes = fit_codes(df, fields)
    got = {r["k"]: tuple(r["codes"][c] for c in fields) for r in encode(df, codes, fields).collect()}
    assert got == {1: (2, 0, 1), 2: (1, 1, -1), 3: (0, -1, 2), 4: (-1, 0, 0), 5: (3, 2, 1)}
    later = spark.createDataFrame([(9, "KVR", 7, 2.0)], df.schema)
    assert encode(later, codes, fields).first()["codes"] == {"team": 2, "id": -1, "x": 2}


def test_codes_of_linked_rows_equal_dense_ranks(spark, odd_tables):
    rows, fields = linked_fields(spark, odd_tables)
    raw = rows.toPandas()
    key = ["playerId", "season", "file_name", "line_no"]
    got = encode_linked_rows(spark, odd_tables).toPandas().sort_values(key, ignore_index=True)
    raw = raw.sort_values([f"_{k}" for k in key], ignore_index=True)
    assert len(got) == len(raw) and len(fields) == 16 + 6 + len(METRICS)
    unique = ~raw.duplicated([f"_{k}" for k in key], keep=False)
    for field in fields:
        places = {v: i for i, v in enumerate(sorted(raw[field].dropna().unique()))}
        expected = [places.get(v, -1) for v in raw.loc[unique, field]]
        assert [c[field] for c in got.loc[unique, "codes"]] == expected, field


def test_vocabulary_has_no_largest_size(spark):
    df = spark.range(1200).selectExpr("concat('T', id) AS team", "if(id % 2 = 0, 'C', NULL) AS position")
    levels = fit_vocabulary(df).levels
    assert len(levels["team"]) == 1200 and levels["position"] == ("C",)


def test_rewriting_a_run_replaces_it_whole_and_leaves_others(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="store-"), "predictions")

    def rows(*members):
        values = {"playerId": 1, "name": "Made Up", "prediction": None}
        return spark.createDataFrame([tuple({**values, "run_id": run, "horizon": 1, "family": "neural_net", "member": m}[c]
                                            for c in MEMBER_PREDICTIONS_SCHEMA.names) for run, m in members],
                                     MEMBER_PREDICTIONS_SCHEMA)

    write_prediction_store(spark, rows((1, 0), (1, 1), (2, 0)), store)
    write_prediction_store(spark, rows((1, 2)), store)
    assert sorted((r["run_id"], r["member"]) for r in read_prediction_store(spark, store).collect()) == [(1, 2), (2, 0)]


def _situ(pid, season, month, goals, situation="all"):
    metrics = [goals if m == "I_F_goals" else 0.0 for m in METRICS]
    return (pid, season, "Made Up", "AAA", "C", situation, 10, *metrics, f"situational_{season}.csv",
            datetime.datetime(2020, month, 1))


def test_commit_rewrites_only_the_seasons_a_delivery_names(spark):
    table = SeasonTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    table.commit(spark.createDataFrame([_situ(1, 2018, 1, 1.0), _situ(1, 2019, 1, 2.0)], SITUATIONAL_SCHEMA))
    # A delivery that names a player-season without a valid row clears it.
    table.commit(spark.createDataFrame([_situ(1, 2019, 2, 9.0, "4on4")], SITUATIONAL_SCHEMA))
    assert [(r["season"], r["I_F_goals"]) for r in table.current().collect()] == [(2018, 1.0)]
    table.commit(spark.createDataFrame([_situ(2, 2019, 3, 4.0)], SITUATIONAL_SCHEMA))
    assert sorted((r["season"], r["I_F_goals"]) for r in table.current().collect()) == [(2018, 1.0), (2019, 4.0)]
    assert [d for d in os.listdir(os.path.join(table.path, "revision=3")) if "=" in d] == ["season=2019"]
