"""Whole-topic jobs against their reference SQL."""

import pytest

from adpulse.plans import topics as plans
from adpulse.plans import topics_sql as sql
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (plans.topic_snapshot, sql.TOPIC_SNAPSHOT_SQL),
    (plans.topic_preview, sql.TOPIC_PREVIEW_SQL),
    (plans.duplicate_messages, sql.DUPLICATE_MESSAGES_SQL),
    (plans.load_profile, sql.LOAD_PROFILE_SQL),
    (plans.event_mix_profile, sql.EVENT_MIX_PROFILE_SQL),
    (plans.catalog_check, sql.CATALOG_CHECK_SQL),
    (plans.result_dedup, sql.RESULT_DEDUP_SQL),
    (plans.engine_result_diff, sql.ENGINE_RESULT_DIFF_SQL),
    (plans.ad_performance, sql.AD_PERFORMANCE_SQL),
    (plans.partition_silences, sql.PARTITION_SILENCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, query):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), query)


def test_snapshot_end_offsets(spark):
    folder = tables_dir("sf0.001")
    full = plans.topic_snapshot(spark, folder)
    cut = plans.topic_snapshot(spark, folder, {("ctr-results-spark", 0): 10})
    spark_rows = cut.where("topic = 'ctr-results-spark'")
    assert spark_rows.count() == 10
    assert spark_rows.agg({"offset": "max"}).first()[0] == 9
    assert cut.where("topic = 'ctr-results-flink'").count() == full.where("topic = 'ctr-results-flink'").count()
