"""Physical plans of the flagship query: one shuffle, JVM-only, one JSON parse, pruned scan."""

import contextlib
import io

from adpulse.plans import ctr
from tests.conftest import tables_dir


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    buf = io.StringIO()
    try:
        with contextlib.redirect_stdout(buf):
            df.explain()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    return buf.getvalue()


def test_flagship_plan(spark):
    plan = _plan(ctr.windowed_ctr(spark, tables_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<value:binary>" in plan
    assert "HashAggregate" in plan and "partial_count" in plan


def test_strict_decode_parses_once(spark):
    plan = _plan(ctr.parse_events_strict(spark, tables_dir("sf0.01")))
    assert plan.count("from_json(") == 1
    assert plan.count("jsonObjectKeys(") == 1
