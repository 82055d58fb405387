"""Latency analytics jobs against their reference SQL."""

import pytest

from adpulse.plans import latency as plans
from adpulse.plans import latency_sql as sql
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.normalize_results, sql.NORMALIZE_RESULTS_SQL),
    (plans.result_latency, sql.RESULT_LATENCY_SQL),
    (plans.latency_trace, sql.LATENCY_TRACE_SQL),
    (plans.latency_moments, sql.LATENCY_MOMENTS_SQL),
    (plans.percentiles_index, sql.PERCENTILES_INDEX_SQL),
    (plans.percentiles_linear, sql.PERCENTILES_LINEAR_SQL),
    (plans.latency_budget, sql.LATENCY_BUDGET_SQL),
    (plans.latency_by_minute, sql.LATENCY_BY_MINUTE_SQL),
    (plans.latency_report_basic, sql.LATENCY_REPORT_BASIC_SQL),
    (plans.latency_analyzer_report, sql.LATENCY_ANALYZER_REPORT_SQL),
    (plans.latency_analyzer_trace, sql.LATENCY_ANALYZER_TRACE_SQL),
    (plans.clean_result_lines, sql.CLEAN_RESULT_LINES_SQL),
    (plans.latency_report_linear, sql.LATENCY_REPORT_LINEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, query):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), query)
