"""Latency analytics over the result topics and captured result lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.events import epoch_millis_time, message_text
from adpulse.operators import latency as stats
from adpulse.operators import results as res
from adpulse.operators.ordering import first_rows
from adpulse.session import use_utc
from adpulse.sources.tables import read_messages, read_table

MESSAGE_KEY = ("topic", "partition", "offset")
MESSAGE_ROW = ("topic", "partition", "offset", "timestamp")


def result_records(spark: SparkSession, tables_dir: str, keep=MESSAGE_ROW, messages: DataFrame | None = None,
                   noise_filter: bool = True) -> DataFrame:
    """Decoded result records of both formats, console noise and non-objects skipped."""
    msgs = read_messages(spark, tables_dir, "result_messages") if messages is None else messages
    text = F.col("_text")
    keep_test = res.is_result_line(text) if noise_filter else res.is_json_object(text)
    return res.decode_results(msgs.withColumn("_text", message_text("value")).where(keep_test), text, keep)


def normalized_results(spark: SparkSession, tables_dir: str, keep=MESSAGE_ROW,
                       messages: DataFrame | None = None, noise_filter: bool = True) -> DataFrame:
    return res.normalize_results(result_records(spark, tables_dir, keep, messages, noise_filter), keep)


def samples(spark: SparkSession, tables_dir: str, keep=("topic",), messages: DataFrame | None = None) -> DataFrame:
    """Latency samples of both formats: generation minus earliest insertion."""
    return res.latency_samples(normalized_results(spark, tables_dir, MESSAGE_ROW, messages), keep)


def normalize_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result messages of both formats as one canonical row each."""
    use_utc(spark)
    return normalized_results(spark, tables_dir, MESSAGE_KEY)


def result_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latency sample per valid result message, with its window end."""
    use_utc(spark)
    return res.latency_samples(normalized_results(spark, tables_dir, MESSAGE_KEY), (*MESSAGE_KEY, "window_end"))


def latency_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window end, latency and CTR (4 decimals) for every snake-format record."""
    use_utc(spark)
    decoded = result_records(spark, tables_dir, MESSAGE_KEY, noise_filter=False)
    gen, ins = F.col("result_generation_time_ms"), F.col("min_insertion_time_ms")
    return (decoded.select(*MESSAGE_KEY, "window_end_time", F.try_subtract(gen, ins).alias("latency_ms"),
                           F.round("ctr", 4).alias("ctr"))
            .where(F.col("latency_ms").isNotNull()))


def latency_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, sample stdev, min and max of latency per result topic."""
    use_utc(spark)
    out = stats.latency_stats(samples(spark, tables_dir), ["topic"], median=True)
    return out.select("topic", F.col("n").alias("sample_count"), "mean", "median", "stdev", "min", "max")


def percentiles_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50, p95, p99 per result topic: the sorted value at index floor(n*p)."""
    use_utc(spark)
    out = stats.latency_stats(samples(spark, tables_dir), ["topic"], index=(50, 95, 99), with_moments=False)
    return out.select("topic", F.col("n").alias("sample_count"), "p50", "p95", "p99")


def percentiles_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50, p95, p99 per result topic by linear interpolation at (n-1)*p."""
    use_utc(spark)
    out = stats.latency_stats(samples(spark, tables_dir), ["topic"], linear=(50, 95, 99), with_moments=False)
    return out.select("topic", F.col("n").alias("sample_count"), F.col("lin_p50").alias("p50"),
                      F.col("lin_p95").alias("p95"), F.col("lin_p99").alias("p99"))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """p50, p95, p99 per result topic from bounded-memory quantile sketches."""
    use_utc(spark)
    out = stats.approx_percentiles(samples(spark, tables_dir), ["topic"], accuracy=accuracy)
    return out.select("topic", F.col("n").alias("sample_count"), "p50", "p95", "p99")


def latency_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample count, mean and index percentiles per result topic and minute of emission."""
    use_utc(spark)
    norm = normalized_results(spark, tables_dir, MESSAGE_ROW)
    minute_samples = res.latency_samples(
        norm.withColumn("minute", F.date_trunc("minute", epoch_millis_time("generation_ms"))),
        ("topic", "minute"))
    out = stats.latency_stats(minute_samples, ["topic", "minute"], index=(50, 95, 99))
    return out.select("topic", "minute", F.col("n").alias("sample_count"), "mean", "p50", "p95", "p99")


def latency_report_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat report per topic: count, mean, median (upper middle), p95, p99, min, max."""
    use_utc(spark)
    out = stats.latency_stats(samples(spark, tables_dir), ["topic"], index=(50, 95, 99))
    return out.select("topic", F.col("n").alias("count"), "mean", F.col("p50").alias("median"),
                      "p95", "p99", "min", "max")


REPORT_STRUCT = ("mean", "median", "stdev", "min", "max", "p50", "p95", "p99")


def full_reports(spark: SparkSession, tables_dir: str, first: int = 1000, collection_duration_s: int = 45,
                 messages: DataFrame | None = None) -> DataFrame:
    """Nested latency report per topic over its first ``first`` messages (invalid ones count)."""
    msgs = read_messages(spark, tables_dir, "result_messages") if messages is None else messages
    head = first_rows(msgs, first)
    norm = normalized_results(spark, tables_dir, MESSAGE_ROW, messages=head)
    per_sample = res.latency_samples(norm, ("topic", "window_end"))
    summary = stats.latency_stats(per_sample, ["topic"], index=(50, 95, 99), median=True)
    windows = per_sample.groupBy("topic").agg(F.count_distinct("window_end").alias("_windows"))
    return (summary.join(windows, "topic")
            .select("topic", F.col("n").alias("sample_count"),
                    F.coalesce(F.when(F.col("_windows") > 0, F.col("_windows")), F.col("n")).alias("window_count"),
                    F.struct(*[F.col(c) for c in REPORT_STRUCT]).alias("latency_ms"),
                    F.lit(collection_duration_s).cast("long").alias("collection_duration_s"),
                    (F.unix_micros(F.current_timestamp()) / F.lit(1e6)).alias("timestamp")))


def latency_analyzer_report(spark: SparkSession, tables_dir: str, first: int = 100) -> DataFrame:
    """Latency over the first ``first`` snake samples of each topic, interpolated percentiles."""
    use_utc(spark)
    decoded = result_records(spark, tables_dir, MESSAGE_ROW, noise_filter=False)
    snake = res.snake_samples(decoded, MESSAGE_ROW)
    head = first_rows(snake, first)
    out = stats.latency_stats(head, ["topic"], linear=(95, 99), median=True)
    return out.select("topic", F.col("n").alias("count"), "mean", "median",
                      F.col("lin_p95").alias("p95"), F.col("lin_p99").alias("p99"), "min", "max")


def latency_analyzer_trace(spark: SparkSession, tables_dir: str, first: int = 100) -> DataFrame:
    """Per-sample trace behind :func:`latency_analyzer_report`: for the first ``first``
    snake samples of each topic, the window end as sent, the latency and the CTR
    rounded to 4 decimals, numbered from 0 in message order."""
    use_utc(spark)
    decoded = result_records(spark, tables_dir, MESSAGE_ROW, noise_filter=False)
    gen, ins = F.col("result_generation_time_ms"), F.col("min_insertion_time_ms")
    snake = decoded.withColumn("latency_ms", F.try_subtract(gen, ins)).where(F.col("latency_ms").isNotNull())
    return (first_rows(snake, first, number="sample_no")
            .select("topic", "sample_no", "partition", "offset", "window_end_time",
                    "latency_ms", F.round("ctr", 4).alias("ctr")))


def latency_budget(spark: SparkSession, tables_dir: str, delay_ms: int = 5000, expected_ms: tuple[int, int] = (15_000, 20_000)) -> DataFrame:
    """Where each result topic's latency goes, and how much of it is as expected.

    From the earliest insertion to the window's end the window is open; then the watermark
    delay passes; the rest is processing. ``below``, ``expected`` and ``above`` count samples
    by the expected range, which includes both ends.
    """
    use_utc(spark)
    norm = normalized_results(spark, tables_dir, MESSAGE_ROW).where(F.col("window_end").isNotNull())
    timed = res.latency_samples(norm, ("topic", "insertion_ms", F.unix_millis("window_end").alias("end_ms")))
    low, high = expected_ms
    latency, opened = F.col("latency_ms"), F.col("end_ms").cast("double") - F.col("insertion_ms")
    return timed.groupBy("topic").agg(
        F.count("*").alias("sample_count"), F.avg(latency).alias("mean_latency"), F.avg(opened).alias("mean_window"),
        F.avg(latency - opened - delay_ms).alias("mean_processing"), F.count_if(latency < low).alias("below"),
        F.count_if(latency.between(low, high)).alias("expected"), F.count_if(latency > high).alias("above"))


def capture_records(spark: SparkSession, tables_dir: str, noise_filter: bool = True,
                    lines: DataFrame | None = None) -> DataFrame:
    """Decoded result records among captured console lines; each (file, line) once.

    Copies of a (file, line number) are identical lines, so lines are filtered and
    decoded first and only the small decoded records are shuffled to drop copies.
    """
    raw = read_table(spark, tables_dir, "capture_lines") if lines is None else lines
    text = F.col("line")
    keep = res.is_result_line(text) if noise_filter else (~text.rlike(r"^\s*$") & res.is_json_object(text))
    decoded = res.decode_results(raw.where(keep), text, ("file_name", "line_no"))
    return decoded.dropDuplicates(["file_name", "line_no"])


def clean_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result records among captured console lines, with the fields of both formats."""
    use_utc(spark)
    return capture_records(spark, tables_dir)


def latency_report_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured file: count, mean, median and interpolated p95 and p99 of snake records."""
    use_utc(spark)
    snake = res.snake_samples(capture_records(spark, tables_dir, noise_filter=False), ("file_name",))
    out = stats.latency_stats(snake, ["file_name"], linear=(95, 99), median=True)
    return out.select("file_name", F.col("n").alias("count"), "mean", "median",
                      F.col("lin_p95").alias("p95"), F.col("lin_p99").alias("p99"))

