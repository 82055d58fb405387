"""Properties: merging partial counts of any split equals counting the whole."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.operators import ctr as ctr_ops
from adpulse.operators import decode
from tests.conftest import tables_dir


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.lists(st.integers(min_value=1, max_value=918), min_size=1, max_size=4, unique=True))
def test_merge_of_any_split_equals_whole(spark, cuts):
    messages = spark.read.parquet(f"{tables_dir('sf0.001')}/ad_messages.parquet")
    bounds = [0, *sorted(cuts), 10**9]
    keys = ["campaign_id", "window_start", "window_end"]
    parts = None
    for lo, hi in zip(bounds, bounds[1:]):
        piece = messages.where((F.col("offset") >= lo) & (F.col("offset") < hi))
        counts = ctr_ops.window_counts(decode.parse_events(piece))
        parts = counts if parts is None else parts.unionByName(counts)
    merged = ctr_ops.merge_counts(parts, keys)
    whole = ctr_ops.windowed_ctr(decode.parse_events(messages))
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_both_wire_formats_round_trip(spark, tmp_path):
    from adpulse.operators.ctr import to_messages
    from adpulse.plans import watermark
    from adpulse.streaming.ctr import read_result_sink

    folder = tables_dir("sf0.01")
    for style, job in (("snake", watermark.results_snake), ("camel", watermark.results_camel)):
        rows = job(spark, folder)
        out = str(tmp_path / style)
        to_messages(rows).write.option("lineSep", "\n").text(out)
        back = read_result_sink(spark, out, style)
        assert back.columns == rows.columns
        assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
