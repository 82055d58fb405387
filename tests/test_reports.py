"""Saved latency reports: listing, saving and loading back."""

import glob
import json
import os

import pytest

from adpulse.plans import reports as plans
from adpulse.plans import latency as latency_plans
from adpulse.plans.reports_sql import REPORT_SUMMARY_SQL
from adpulse.sources.reports import compare_engines, read_report_files, summarize_reports
from tests.conftest import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_report_summary_matches_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(plans.report_summary(spark, folder), duck(folder), REPORT_SUMMARY_SQL)


def test_summary_flags_unreadable_bodies(spark):
    # Made-up report bodies for the test, including a truncated and an empty one.
    rows = [("a.json", '{\n  "sample_count": 3,\n  "latency_ms": {"mean": 1.5, "p99": 4}\n}'),
            ("b.json", '{"count": 3, "mean": 1.5, "p99": 4}'),
            ("c.json", '{"sample_count": 3, "latency_ms": {"mean": 1.5'),
            ("d.json", ""),
            ("e.json", '{"sample_count": 3, "latency_ms": {"mean": 1.5}}')]
    got = {r.file_name: r for r in summarize_reports(spark.createDataFrame(rows, "file_name string, body string"))
           .collect()}
    assert got["a.json"].readable and got["a.json"].samples == 3 and got["a.json"].p99 == 4.0
    for name in ("b.json", "c.json", "d.json", "e.json"):
        assert not got[name].readable and got[name].samples is None


def test_full_report_roundtrip(spark, tmp_path):
    folder = tables_dir("sf0.01")
    out = str(tmp_path / "reports")
    computed = {r.topic: r for r in plans.save_full_reports(spark, folder, out).collect()}
    files = glob.glob(os.path.join(out, "report=*", "*.txt"))
    assert len(files) == len(computed) == 2
    for path in files:
        text = open(path).read()
        assert text.count("\n") > 5  # indented
        doc = json.loads(text)
        assert isinstance(doc["latency_ms"]["p99"], int)
    loaded = {r.topic: r for r in plans.read_reports(spark, out).collect()}
    assert loaded == computed
    # Saved files can be listed by the summary as well.
    listed = summarize_reports(read_report_files(spark, out)).collect()
    assert all(r.readable for r in listed) and len(listed) == 2


def test_full_report_statistics(spark):
    """The nested report over the first 1000 messages agrees with a direct computation."""
    folder = tables_dir("sf0.1")
    con = duck(folder)
    got = {r.topic: r for r in latency_plans.full_reports(spark, folder).collect()}
    want = con.execute("""
      WITH head AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") rn
                       FROM result_messages) WHERE rn <= 1000
      ) SELECT topic, count(*) FROM head GROUP BY topic""").fetchall()
    assert {t for t, _ in want} == set(got)
    for topic, report in got.items():
        assert report.sample_count <= 1000
        lat = report.latency_ms
        assert lat.min <= lat.p50 <= lat.p95 <= lat.p99 <= lat.max
        assert report.collection_duration_s == 45


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_full_report_matches_reference_sql(spark, scale):
    from adpulse.plans.reports_sql import FULL_REPORT_STATS_SQL

    folder = tables_dir(scale)
    flat = latency_plans.full_reports(spark, folder).select(
        "topic", "sample_count", "window_count", "latency_ms.mean", "latency_ms.median", "latency_ms.stdev",
        "latency_ms.min", "latency_ms.max", "latency_ms.p50", "latency_ms.p95", "latency_ms.p99",
        "collection_duration_s")
    assert_same_rows(flat, duck(folder), FULL_REPORT_STATS_SQL)


def test_report_jobs_save_and_load(spark):
    folder = tables_dir("sf0.01")
    saved = {r.topic: r for r in plans.latency_report_full(spark, folder).collect()}
    loaded = {r.topic: r for r in plans.report_roundtrip(spark, folder).collect()}
    assert set(saved) == set(loaded) == {"ctr-results-spark", "ctr-results-flink"}
    for topic in saved:
        assert saved[topic].latency_ms == loaded[topic].latency_ms
        assert saved[topic].sample_count == loaded[topic].sample_count


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_engine_comparison_matches_reference_sql(spark, scale):
    from adpulse.plans.reports_sql import ENGINE_COMPARISON_SQL

    assert_same_rows(plans.engine_comparison(spark, tables_dir(scale)), duck(tables_dir(scale)), ENGINE_COMPARISON_SQL)


def test_engines_are_compared_over_all_samples(spark):
    # Reports made up for this test.
    def body(n, mean, p99):
        return f'{{"sample_count": {n}, "latency_ms": {{"mean": {mean}, "p99": {p99}}}}}'

    files = [("runs/steady_100_spark.json", body(1, 10.0, 5)), ("steady_100_spark_7.json", body(3, 20.0, 9)), ("steady_100_flink_1.json", body(2, 35, 1)),
             ("steady_100_flink_2.json", body(0, 1, 1)), ("steady_100_Flink_2.json", body(1, 1, 1)), ("a_flink_spark_1.json", body(2, 1, 1)),
             ("steady_100_spark_x.json", body(1, 1, 1)), ("b_spark.json", "{"), ("c_spark.json.bak", body(1, 1, 1))]
    found = {r.load: tuple(r)[1:] for r in compare_engines(spark.createDataFrame(files, "file_name string, body string")).collect()}
    assert found == {"steady_100": (2, 4, 17.5, 9.0, 1, 2, 35.0, 1.0, 2.0), "a_flink": (1, 2, 1.0, 1.0, 0, 0, None, None, None)}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_run_reports_match_reference_sql(spark, tmp_path, scale):
    from adpulse.plans.reports_sql import RUN_LATENCY_REPORT_SQL

    reports = plans.save_run_reports(spark, tables_dir(scale), f"{tmp_path}/runs")
    assert_same_rows(reports, duck(tables_dir(scale)), RUN_LATENCY_REPORT_SQL)
    saved = [json.load(open(path)) for path in glob.glob(f"{tmp_path}/runs/topic=*/run=*/*.txt")]
    assert sorted((d["topic"], d["run"], d["sample_count"]) for d in saved) == sorted((r.topic, r.run, r.sample_count) for r in reports.collect())
