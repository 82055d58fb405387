"""Clean ingestion, incremental CTR merging and line files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import decode
from adpulse.plans import ctr_sql, ingest, merge
from adpulse.session import conf_override
from adpulse.sources.tables import MESSAGE_SCHEMA
from adpulse.streaming import ingest as stream_ingest
from adpulse.streaming.ingest import read_events, read_quarantine
from tests.conftest import assert_same_rows, duck, tables_dir


def test_ingest_splits_every_message_once(spark, tmp_path):
    folder = tables_dir("odd")
    events_path, quarantine_path = ingest.ingest_topic(spark, folder, str(tmp_path / "ingest"))
    events, quarantine = read_events(spark, events_path), read_quarantine(spark, quarantine_path)
    total = spark.read.parquet(f"{folder}/ad_messages.parquet").count()
    keys = ["topic", "partition", "offset"]
    assert events.count() + quarantine.count() == total
    assert events.select(keys).union(quarantine.select(keys)).distinct().count() == total
    assert "event_hour" in events.columns
    assert_same_rows(quarantine.select("topic", "partition", "offset", "value", "reason"), duck(folder),
                     ctr_sql.INGEST_QUARANTINE_SQL)


def test_ingest_reads_files_of_bounded_size(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ingest, "FILE_OFFSETS", 100)
    ingest.ingest_topic(spark, tables_dir("sf0.001"), str(tmp_path))
    files = spark.read.parquet(f"{tmp_path}/topic").groupBy("_metadata.file_path").count().collect()
    assert max(f["count"] for f in files) <= 100


def event_text(n, spaces=0):
    """A valid message, made up for these tests."""
    return (f'{{"user_id": "u{n}", "ad_id": "a", "campaign_id": "c", "event_type": "view", {" " * spaces}'
            f'"event_time_ns": {n}000000000, "insertion_time_ms": {n}000}}')


def classified(spark, texts):
    rows = [(t, "ads", 0, k, dt.datetime(2024, 1, 1)) for k, t in enumerate(texts)]
    return decode.classify_events(spark.createDataFrame(rows, MESSAGE_SCHEMA))


def test_ingest_does_not_keep_the_text_of_valid_messages(spark, monkeypatch, tmp_path):
    write, kept = stream_ingest._write_partitions, []

    def memory():
        return sum(x.memSize() + x.diskSize() for x in spark._jsc.sc().getRDDStorageInfo())

    monkeypatch.setattr(stream_ingest, "_write_partitions", lambda *args: write(*args) or kept.append(memory()))
    before = memory()
    batch = classified(spark, [event_text(n, spaces=100_000 + n).encode() for n in range(1, 41)])
    stream_ingest.ingest_batch(batch, 0, f"{tmp_path}/events", f"{tmp_path}/quarantine")
    assert 0 < kept[0] - before < 400_000
    assert read_events(spark, f"{tmp_path}/events").count() == 40


def test_ingest_batch_of_odd_and_repeated_messages(spark, tmp_path):
    valid, unknown = event_text(5), event_text(6).replace("ad_id", "ad")
    texts = [valid, None, valid, "", "no event", unknown, unknown, "{}"]
    batch = classified(spark, [t if t is None else t.encode() for t in texts])
    for _ in range(2):  # a batch that is replayed replaces its earlier rows
        stream_ingest.ingest_batch(batch, 3, f"{tmp_path}/events", f"{tmp_path}/quarantine")
    events = read_events(spark, f"{tmp_path}/events").select("offset", "user_id", "event_time_ns", "insertion_time_ms", "batch_id")
    assert sorted(map(tuple, events.collect())) == [(k, "u5", 5_000_000_000, 5000, 3) for k in (0, 2)]
    rejected = read_quarantine(spark, f"{tmp_path}/quarantine").select("offset", "value", "reason").collect()
    null, broken, key, campaign = decode.REASONS[:4]
    assert sorted(map(tuple, rejected)) == [(1, None, null), (3, "", broken), (4, "no event", broken), (5, unknown, key),
                                            (6, unknown, key), (7, "{}", campaign)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_merge_equals_whole_topic(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(merge.ctr_incremental_merge(spark, folder), duck(folder), ctr_sql.WINDOWED_CTR_SQL)


def test_reapplied_increment_changes_nothing(spark, tmp_path):
    folder = tables_dir("sf0.001")
    table = str(tmp_path / "merge")
    messages = spark.read.parquet(f"{folder}/ad_messages.parquet")
    assert merge.apply_increment(spark, table, messages, "ad-events", 0, 0, 300)
    before = sorted(merge.read_merged(spark, table).collect(), key=repr)
    assert not merge.apply_increment(spark, table, messages, "ad-events", 0, 0, 300)
    assert sorted(merge.read_merged(spark, table).collect(), key=repr) == before


def test_messages_of_one_file_are_decoded_by_several_tasks(spark, monkeypatch, tmp_path):
    decoded, parse = [], merge.decode.parse_events
    monkeypatch.setattr(merge.decode, "parse_events", lambda rows: decoded.append(rows) or parse(rows))
    messages = spark.read.parquet(f"{tables_dir('sf0.001')}/ad_messages.parquet")
    merge.apply_increment(spark, str(tmp_path / "merge"), messages, "ad-events", 0, 0, 300)
    with conf_override(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert decoded[0].select(F.spark_partition_id()).distinct().count() > 1


def test_overlapping_increments_count_each_message_once(spark, tmp_path):
    folder, table = tables_dir("sf0.001"), str(tmp_path / "merge")
    messages = spark.read.parquet(f"{folder}/ad_messages.parquet")
    for start, end in ((200, 500), (0, 250), (100, 600), (400, 10**9), (0, 10**9)):
        merge.apply_increment(spark, table, messages, "ad-events", 0, start, end)
    con = duck(folder)
    con.execute('CREATE OR REPLACE VIEW ad_messages AS SELECT * FROM read_parquet(\'' + folder + '/ad_messages.parquet\') WHERE "partition" = 0')
    assert_same_rows(merge.read_merged(spark, table), con, ctr_sql.WINDOWED_CTR_SQL)


def test_increments_leave_other_days_alone(spark, tmp_path):
    # Events made up for this test: two on one day, one on the next.
    day = 86_400 * 10**9
    rows = [(bytearray(f'{{"campaign_id": "c", "event_type": "view", "event_time_ns": {t}}}'.encode()), "t", 0, k)
            for k, t in enumerate((5, day + 5, 7))]
    messages, table = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").withColumn(
        "timestamp", F.lit("2026-01-01").cast("timestamp")), str(tmp_path / "merge")

    def files():
        return set(merge.read_merged(spark, table).inputFiles())

    merge.apply_increment(spark, table, messages, "t", 0, 0, 2)
    before = files()
    merge.apply_increment(spark, table, messages, "t", 0, 1, 3)
    assert len(before & files()) == 1 and len(files()) == 2
    assert sorted(r.views for r in merge.read_merged(spark, table).collect()) == [1, 2]


@pytest.mark.parametrize("applied,left", [([], [(3, 9)]), ([(0, 3), (9, 12)], [(3, 9)]), ([(4, 5), (5, 7)], [(3, 4), (7, 9)]),
                                          ([(0, 20)], []), ([(6, 20), (1, 4)], [(4, 6)])])
def test_offsets_left_to_apply(applied, left):
    assert merge.uncovered(3, 9, applied) == left


def test_jsonl_scan_round_trip(spark):
    folder = tables_dir("sf0.01")
    got = ingest.jsonl_scan(spark, folder)
    want = (spark.read.parquet(f"{folder}/capture_lines.parquet").dropDuplicates(["file_name", "line_no"])
            .selectExpr("file_name", "regexp_replace(line, '\\r$', '') AS line"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jsonl_scan_matches_reference_sql(spark):
    from adpulse.plans.topics_sql import JSONL_SCAN_SQL

    folder = tables_dir("odd")
    assert_same_rows(ingest.jsonl_scan(spark, folder), duck(folder), JSONL_SCAN_SQL)
