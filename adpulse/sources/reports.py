"""Saved latency reports: one indented JSON document per topic.

Reports are written with Spark's JSON generator in pretty mode, one file per
report, and read back with an explicit nested schema so integers stay integers
and indented and one-line documents read alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.events import json_objects

LATENCY_STRUCT = T.StructType([
    T.StructField("mean", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("stdev", T.DoubleType()),
    T.StructField("min", T.LongType()),
    T.StructField("max", T.LongType()),
    T.StructField("p50", T.LongType()),
    T.StructField("p95", T.LongType()),
    T.StructField("p99", T.LongType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("sample_count", T.LongType()),
    T.StructField("window_count", T.LongType()),
    T.StructField("latency_ms", LATENCY_STRUCT),
    T.StructField("collection_duration_s", T.LongType()),
    T.StructField("timestamp", T.DoubleType()),
])


def report_documents(reports: DataFrame) -> DataFrame:
    """Each report row as one indented JSON document (``report`` key, ``document`` text)."""
    cols = [c for c in REPORT_SCHEMA.fieldNames() if c in reports.columns]
    return reports.select(F.col("topic").alias("report"),
                          F.to_json(F.struct(*cols), {"pretty": "true"}).alias("document"))


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write one indented JSON document per report under ``folder/report=<topic>/``.

    Rows are partitioned by report first, so each folder receives exactly one file.
    """
    docs = report_documents(reports)
    (docs.repartition("report").write.mode("errorifexists").partitionBy("report")
     .option("lineSep", "\n").text(folder))


def write_run_reports(reports: DataFrame, folder: str) -> None:
    """Write one indented JSON document per benchmark run under ``folder/topic=<topic>/run=<n>/``."""
    docs = reports.select("topic", "run", F.to_json(F.struct(*reports.columns), {"pretty": "true"}).alias("document"))
    (docs.repartition("topic", "run").write.partitionBy("topic", "run").option("lineSep", "\n").text(folder))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Load saved report documents (indented or one-line) with the nested schema."""
    return (spark.read.schema(REPORT_SCHEMA).option("multiLine", "true").json(path)
            .select(*REPORT_SCHEMA.fieldNames()))


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("sample_count", T.LongType()),
    T.StructField("latency_ms", T.StructType([T.StructField("mean", T.DoubleType()),
                                              T.StructField("p99", T.DoubleType())])),
])


def summarize_reports(files: DataFrame, name: str = "file_name", body: str = "body") -> DataFrame:
    """File name, sample count, mean and p99 of each saved report, flagging unreadable ones.

    A body is readable when it is one JSON object holding ``sample_count`` and
    ``latency_ms`` with ``mean`` and ``p99``; otherwise the three values are NULL.
    """
    doc = json_objects(F.col(body), _SUMMARY_SCHEMA)
    parsed = files.select(F.col(name).alias("file_name"),
                          doc.isNotNull().alias("_object"),
                          doc["sample_count"].alias("_n"), doc["latency_ms"]["mean"].alias("_mean"),
                          doc["latency_ms"]["p99"].alias("_p99"))
    readable = (F.col("_object") & F.col("_n").isNotNull() & F.col("_mean").isNotNull()
                & F.col("_p99").isNotNull())
    return parsed.select("file_name",
                         F.when(readable, F.col("_n")).alias("samples"),
                         F.when(readable, F.col("_mean")).alias("mean"),
                         F.when(readable, F.col("_p99")).alias("p99"),
                         readable.alias("readable"))


_REPORT_NAME = r"(?s)^(?:.*/)?([^/]+)_(spark|flink)(?:_[0-9]+)?\.json\z"


def compare_engines(files: DataFrame) -> DataFrame:
    """Latency of both engines under each load, combined from their saved reports.

    A file is named after its load and engine, with an optional number. Only readable reports
    with a positive sample count are used. Means weigh by sample count, so they are the means
    over all samples. An engine without reports has counts of 0 and no latency.
    """
    load, engine = (F.regexp_extract("file_name", _REPORT_NAME, k) for k in (1, 2))
    usable = summarize_reports(files).where(F.col("readable") & (F.col("samples") > 0)).withColumns({"load": load, "engine": engine})

    def side(name: str) -> list:
        own = F.col("engine") == name
        samples = F.coalesce(F.sum(F.when(own, F.col("samples"))), F.lit(0))
        return [F.count_if(own).alias(f"{name}_reports"), samples.alias(f"{name}_samples"),
                (F.sum(F.when(own, F.col("mean") * F.col("samples"))) / F.sum(F.when(own, F.col("samples")))).alias(f"{name}_mean"),
                F.max(F.when(own, F.col("p99"))).alias(f"{name}_worst_p99")]

    return (usable.where(F.col("engine") != "").groupBy("load").agg(*side("spark"), *side("flink"))
            .withColumn("mean_ratio", F.try_divide("flink_mean", "spark_mean")))


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved report files as (file_name, body) rows, one per file."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")))
