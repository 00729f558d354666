"""Plan shapes that matter at scale: pruning, shuffles and no Python in the feed path."""

from __future__ import annotations

import contextlib
import io

from rinkcast.plans import feeds, panel


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_latest_season_read_prunes_partitions(spark, sf0001):
    plan = _plan(panel.panel_partition_roundtrip(spark, sf0001))
    assert "PartitionFilters: [isnotnull(season" in plan


def test_feed_path_runs_without_python(spark, sf0001):
    plan = _plan(panel.build_panel(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pivot_shuffles_the_feed_once(spark, sf0001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(feeds.pivot_situations(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    physical = plan.split("\n\n")[0]
    # One exchange of the raw rows and one of the pre-aggregated latest loads.
    assert physical.count("Exchange") == 2
    assert "ReadSchema" in plan
