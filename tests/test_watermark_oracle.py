"""Watermark audit jobs against SQL that states the per-record rule directly."""

import pytest

from adpulse.plans import watermark as plans
from adpulse.plans import watermark_sql as sql
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.watermark_audit, sql.WATERMARK_AUDIT_SQL),
    (plans.ctr_backfill, sql.CTR_BACKFILL_SQL),
    (plans.late_events_by_window, sql.LATE_EVENTS_BY_WINDOW_SQL),
    (plans.replay_latency_report, sql.REPLAY_LATENCY_REPORT_SQL),
    (plans.window_close_times, sql.WINDOW_CLOSE_TIMES_SQL),
    (plans.results_snake, sql.RESULTS_SNAKE_SQL),
    (plans.results_camel, sql.RESULTS_CAMEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, query):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), query)


def test_backfill_rerun_replaces(spark, tmp_path):
    folder = tables_dir("sf0.001")
    out = str(tmp_path / "backfill")
    first = plans.backfill_ctr(spark, folder, out).count()
    second = plans.backfill_ctr(spark, folder, out).count()
    assert first == second > 0
