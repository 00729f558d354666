"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import math
import os

import pytest

from rinkcast.session import build_session

TABLES = ["skater_situations", "boxscore_raw", "ranked_lists", "ensemble_members",
          "member_predictions", "scoring_weights", "orders", "customer", "nation",
          "documents", "benchmark"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="rinkcast-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _exact(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _split(row):
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            floats.append(v)
            exact.append("<f>")
        else:
            exact.append(_exact(v))
    return tuple(exact), tuple(floats)


def _key(part):
    exact, floats = part
    return (tuple((x is None, str(type(x)), x if x is not None else 0) for x in exact),
            tuple((math.isnan(f), f if not math.isnan(f) else 0.0) for f in floats))


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """The job's rows equal the reference SQL's rows as a multiset (floats within 1e-9 rel)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a = sorted((_split(r) for r in got), key=_key)
    b = sorted((_split(r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected; first: {a[:2]} vs {b[:2]}"
    for x, y in zip(a, b):
        assert x[0] == y[0] and all(_close(f, g) for f, g in zip(x[1], y[1])), f"row {x} vs {y}"
