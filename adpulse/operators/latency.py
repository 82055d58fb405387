"""End-to-end latency statistics over sample tables.

A sample table holds one integral latency (ms) per row plus grouping columns
(topic, file, minute, ...). Moments come from Spark's mergeable aggregates;
order statistics from :mod:`adpulse.operators.quantiles`, which never ranks a
whole group in one task.

Percentile rules:

* index  - the sorted value at zero-based position ``floor(n * p)``;
* linear - interpolation at position ``(n - 1) * p`` (NumPy's default);
* median - the middle value, or the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators import quantiles as q


def latency_stats(samples: DataFrame, by: Sequence[str], value: str = "latency_ms",
                  index: Sequence[int] = (), linear: Sequence[int] = (), median: bool = False,
                  with_moments: bool = True) -> DataFrame:
    """Moments plus the requested order statistics per group.

    Adds ``p{N}`` (index rule) for each percent in ``index``, ``lin_p{N}`` for each
    percent in ``linear`` and ``median`` when asked. The samples are read once into
    a table of value counts; everything else is computed from it. Groups without
    samples give no row.
    """
    by = list(by)
    counts = q.value_counts(samples, by, value)
    ranks = {}
    for pct in index:
        ranks[f"p{pct}"] = q.index_rank(pct)
    for pct in linear:
        lo, hi = q.linear_ranks(pct)
        ranks[f"_lin{pct}_lo"] = lo
        ranks[f"_lin{pct}_hi"] = hi
    if median:
        ranks["_med_lo"] = q.lower_middle
        ranks["_med_hi"] = q.upper_middle
    if not ranks:
        return q.moments_from_counts(counts, by)
    ordered = q.values_at_ranks(counts, by, ranks)
    n = F.col("n")
    for pct in linear:
        lo, hi = F.col(f"_lin{pct}_lo"), F.col(f"_lin{pct}_hi")
        ordered = ordered.withColumn(f"lin_p{pct}", lo + q.linear_fraction(n, pct) * (hi - lo))
    if median:
        ordered = ordered.withColumn("median", (F.col("_med_lo") + F.col("_med_hi")) / F.lit(2.0))
    ordered = ordered.drop(*[c for c in ordered.columns if c.startswith("_")])
    if not with_moments:
        return ordered
    stats = q.moments_from_counts(counts, by)
    if by:
        return stats.join(ordered.drop("n"), by)
    # Both sides hold exactly one row when there are samples, none otherwise.
    one = F.lit(0).alias("_one")
    rest = ordered.drop("n")
    return stats.select(one, *stats.columns).join(rest.select(one, *rest.columns), "_one").drop("_one")


def approx_percentiles(samples: DataFrame, by: Sequence[str], value: str = "latency_ms",
                       percents: Sequence[int] = (50, 95, 99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from mergeable quantile sketches.

    The rank error is at most ``n / accuracy``; with the default 10,000 that is
    0.01% of the samples, and memory per group stays bounded however large it grows.
    """
    v = F.col(value)
    ps = F.array(*[F.lit(p / 100.0) for p in percents])
    agg = (samples.where(v.isNotNull()).groupBy(*by)
           .agg(F.count(v).alias("n"), F.percentile_approx(v, ps, accuracy).alias("_ps")))
    return agg.select(*by, "n", *[F.col("_ps")[i].alias(f"p{p}") for i, p in enumerate(percents)])
