"""A windowed CTR table maintained by merging increments of the topic.

An increment is an offset range ``[start, end)`` of one topic partition. Applying it counts
the events of those offsets that no earlier increment covered, and upserts these partial counts
(sum views, sum clicks, minimum insertion time; CTR recomputed). So increments may come in any
order, overlap, or come again, and every message counts once.

The table is kept by day. An increment writes the days that it touches to new files and leaves
all others alone. The last step appends one row to the commit log: the offsets covered so far
and the folder of each day. An apply that stops before that step changes nothing and is simply
done again. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import ctr as ctr_ops
from adpulse.operators import decode
from adpulse.session import materialize, run_folder, use_utc
from adpulse.sources.tables import read_messages

COMMIT = ("version int, ranges array<struct<topic: string, partition: int, start: bigint, end: bigint>>, "
          "days array<struct<day: date, folder: string>>")
MERGED_ROW = ("campaign_id string, window_start timestamp, window_end timestamp, views bigint, clicks bigint, "
              "ctr double, min_insertion_time_ms bigint")
KEYS = ("campaign_id", "window_start", "window_end")


def uncovered(start: int, end: int, applied: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of ``[start, end)`` that lie in none of the ``applied`` ranges."""
    parts = []
    for low, high in sorted(applied):
        if low >= end:
            break
        if low > start:
            parts.append((start, low))
        start = max(start, high)
    return parts + [(start, end)] if start < end else parts


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same offsets in as few ranges as possible."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def _last_commit(spark: SparkSession, table: str) -> Row | None:
    try:
        return spark.read.schema(COMMIT).parquet(f"{table}/commits").orderBy(F.desc("version")).first()
    except AnalysisException as err:  # no commit yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _read_days(spark: SparkSession, table: str, folders: Iterable[str]) -> DataFrame:
    paths = [f"{table}/{folder}" for folder in folders]
    return spark.read.schema(MERGED_ROW).parquet(*paths) if paths else spark.createDataFrame([], MERGED_ROW)


def read_merged(spark: SparkSession, table: str) -> DataFrame | None:
    """The current merged CTR table, or None before the first increment."""
    last = _last_commit(spark, table)
    return None if last is None else _read_days(spark, table, [d.folder for d in last.days])


def apply_increment(spark: SparkSession, table: str, messages: DataFrame, topic: str, partition: int,
                    start: int, end: int, size: str = ctr_ops.WINDOW_SIZE) -> bool:
    """Upsert one offset range of a topic partition; False when all of it was applied before."""
    last = _last_commit(spark, table)
    ranges = [tuple(r) for r in last.ranges] if last else []
    days = {d.day: d.folder for d in last.days} if last else {}
    applied = [(low, high) for t, p, low, high in ranges if (t, p) == (topic, partition)]
    fresh = uncovered(start, end, applied)
    if not fresh:
        return False
    wanted = F.lit(False)
    for low, high in fresh:
        wanted = wanted | ((F.col("offset") >= low) & (F.col("offset") < high))
    rows = messages.where((F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(partition)) & wanted)
    # Neighbouring offsets lie in few files, so the messages are spread before they are decoded.
    partial = materialize(ctr_ops.window_counts(decode.parse_events(rows.repartition("offset")), size))
    day = F.to_date("window_start").alias("day")
    touched = [r.day for r in partial.select(day).distinct().collect()]  # one row per day of the increment
    if touched:
        folder = f"data/{uuid.uuid4().hex}"
        before = _read_days(spark, table, [days[d] for d in touched if d in days])
        merged = ctr_ops.merge_counts(before.select(*partial.columns).unionByName(partial), KEYS)
        merged.select("*", day).write.partitionBy("day").parquet(f"{table}/{folder}")
        days.update({d: f"{folder}/day={d}" for d in touched})
    others = [r for r in ranges if r[:2] != (topic, partition)]
    covered = others + [(topic, partition, low, high) for low, high in joined(applied + fresh)]
    commit = (last.version + 1 if last else 0, covered, sorted(days.items()))
    spark.createDataFrame([commit], COMMIT).coalesce(1).write.mode("append").parquet(f"{table}/commits")
    return True


def offset_increments(messages: DataFrame, pieces: int) -> list[tuple[str, int, int, int]]:
    """Split each topic partition's offsets into ``pieces`` contiguous ranges."""
    bounds = messages.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    out = []
    # One row per topic partition.
    for b in bounds.orderBy("topic", "partition").collect():
        step = max(1, -(-(b.hi + 1 - b.lo) // pieces))
        out += [(b.topic, b.partition, s, min(s + step, b.hi + 1)) for s in range(b.lo, b.hi + 1, step)]
    return out


def ctr_incremental_merge(spark: SparkSession, tables_dir: str, pieces: int = 4) -> DataFrame:
    """Merge the input topic in offset-range increments, out of order and with one repeat."""
    use_utc(spark)
    table = run_folder(spark, "ctr-merge") + "/table"
    messages = read_messages(spark, tables_dir, "ad_messages")
    increments = offset_increments(messages, pieces)
    for topic, partition, start, end in [*reversed(increments), *increments[:1]]:
        apply_increment(spark, table, messages, topic, partition, start, end)
    merged = read_merged(spark, table)
    return spark.createDataFrame([], MERGED_ROW) if merged is None else merged
