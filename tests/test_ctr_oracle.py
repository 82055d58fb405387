"""Batch CTR jobs against their reference SQL on the stored tables."""

import pytest

from adpulse.plans import ctr as plans
from adpulse.plans import ctr_sql
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.parse_events, ctr_sql.PARSE_EVENTS_SQL),
    (plans.parse_events_strict, ctr_sql.PARSE_EVENTS_STRICT_SQL),
    (plans.window_counts, ctr_sql.WINDOW_COUNTS_SQL),
    (plans.windowed_ctr, ctr_sql.WINDOWED_CTR_SQL),
    (plans.windowed_ctr_zero, ctr_sql.WINDOWED_CTR_ZERO_SQL),
    (plans.engine_switch_check, ctr_sql.ENGINE_SWITCH_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)
