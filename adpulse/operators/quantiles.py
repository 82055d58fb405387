"""Exact order statistics without sorting whole groups in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window ``ORDER BY`` over a group sorts all of it in a
single task. Here values are counted first (map-side combined), then placed in
fixed-width value buckets. Only the per-bucket counts are ranked per group, and
only the few buckets that hold a requested rank are opened up and ranked value
by value. A bucket spans ``2**BUCKET_BITS`` consecutive integers, so no task ever
ranks more than that many distinct values, however many samples a group holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import materialize

BUCKET_BITS = 16

RankFn = Callable[[Column], Column]


def value_counts(samples: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """How often each distinct value occurs per group: ``by``, ``_v``, ``_c``.

    The samples are read once; the (much smaller) count table is materialized in
    the shared checkpoint folder because every statistic below reads it again.
    NULL values are ignored.
    """
    keys = list(by) or ["_group"]
    data = samples if by else samples.withColumn("_group", F.lit(0))
    counts = (data.where(F.col(value).isNotNull())
              .groupBy(*keys, F.col(value).cast("long").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    return materialize(counts)


def moments_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, mean, sample standard deviation (0 for one sample), min and max from value counts.

    The mean uses an exact decimal sum; the deviation is a second pass over the
    counts around that mean, which stays accurate for large values.
    """
    keys = list(by) or ["_group"]
    v, c = F.col("_v"), F.col("_c")
    first = counts.groupBy(*keys).agg(
        F.sum(c).alias("n"),
        (F.sum(v.cast("decimal(38,0)") * c).cast("double")).alias("_sum"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    first = first.withColumn("mean", F.col("_sum") / F.col("n"))
    spread = (counts.join(first.select(*keys, "mean"), keys)
              .groupBy(*keys).agg(F.sum(c * (v.cast("double") - F.col("mean")) ** 2).alias("_ss")))
    out = first.join(spread, keys).select(
        *keys, "n", "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1))).otherwise(F.lit(0.0)).alias("stdev"),
        "min", "max")
    return out if by else out.drop("_group")


def values_at_ranks(counts: DataFrame, by: Sequence[str], ranks: dict[str, RankFn]) -> DataFrame:
    """Value at each named zero-based rank of every group, in ascending order with ties kept.

    ``counts`` comes from :func:`value_counts`. ``ranks`` maps an output column name
    to a function of the group size ``n`` returning a rank in ``[0, n)``. Returns
    the ``by`` columns, ``n`` and one column per rank name; empty groups give no row.
    """
    keys = list(by) or ["_group"]
    counts = counts.withColumn("_b", F.shiftright("_v", BUCKET_BITS))

    # Rank the buckets of each group: one row per occupied bucket.
    bucket_order = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_group = Window.partitionBy(*keys)
    buckets = (counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
               .withColumn("_bhi", F.sum("_bc").over(bucket_order))
               .withColumn("n", F.sum("_bc").over(whole_group)))

    wanted = F.array(*[F.struct(F.lit(name).alias("name"), fn(F.col("n")).cast("long").alias("rank"))
                       for name, fn in ranks.items()])
    targets = (buckets.select(*keys, "n", "_b", "_bc", "_bhi", F.explode(wanted).alias("_t"))
               .where((F.col("_t.rank") >= F.col("_bhi") - F.col("_bc")) & (F.col("_t.rank") < F.col("_bhi")))
               .select(*keys, "n", "_b", F.col("_t.name").alias("_name"),
                       (F.col("_t.rank") - (F.col("_bhi") - F.col("_bc"))).alias("_r")))

    # Rank values only inside the buckets that hold a requested rank.
    value_order = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    opened = (counts.join(targets.select(*keys, "_b").distinct(), [*keys, "_b"], "left_semi")
              .withColumn("_vhi", F.sum("_c").over(value_order)))
    picked = (opened.join(targets, [*keys, "_b"])
              .where((F.col("_r") >= F.col("_vhi") - F.col("_c")) & (F.col("_r") < F.col("_vhi")))
              .select(*keys, "n", "_name", "_v"))
    wide = picked.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in ranks])
    return wide if by else wide.drop("_group")


def index_rank(percent: int) -> RankFn:
    """Zero-based index ``floor(n * percent / 100)``, in exact integer arithmetic."""
    return lambda n: F.call_function("div", n * F.lit(percent), F.lit(100))


def lower_middle(n: Column) -> Column:
    return F.call_function("div", n - F.lit(1), F.lit(2))


def upper_middle(n: Column) -> Column:
    return F.call_function("div", n, F.lit(2))


def linear_ranks(percent: int) -> tuple[RankFn, RankFn]:
    """The two ranks around position ``(n - 1) * percent / 100``."""
    def lo(n: Column) -> Column:
        return F.call_function("div", (n - F.lit(1)) * F.lit(percent), F.lit(100))

    def hi(n: Column) -> Column:
        return F.least(lo(n) + F.lit(1), n - F.lit(1))

    return lo, hi


def linear_fraction(n: Column, percent: int) -> Column:
    """Fractional part of ``(n - 1) * percent / 100``, exact."""
    return F.pmod((n - F.lit(1)) * F.lit(percent), F.lit(100)).cast("double") / F.lit(100.0)
