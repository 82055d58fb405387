"""Quality rules: documents whose statistics lie far from those of their language and source.

For every language and source the minimum covariance determinant gives a mean and covariance
that outliers can't pull: starting from medians, the three quarters of documents nearest to
the centre are chosen and measured again, three times. Documents with too large a
Mahalanobis distance are rejected. Sources with a few documents are judged by their language. All of it is DataFrame functions; a group's estimates are
sums over its documents, added up before the shuffle, so large groups need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..session import stored

GROUP = ("lang", "source")
FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
STEPS = 3
SUBSET = 0.75

#: Documents that a language's source needs for estimates of its own.
LEAST_GROUP = 20

#: Squared distance beyond which a document is rejected: about the largest that a billion
#: normal documents have with four features.
LIMIT = 46.0

#: Variance that is added to each feature, so that constant ones don't make everything else an outlier.
LEAST_VARIANCE = 0.02

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACES = "[ \t-\r]"
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _get(array: str, at: Column) -> Column:
    return F.get(F.col(array), at)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with counts of its words and characters, lines and repetitions.

    A null or empty text counts as one without words.
    """
    kept = [c for c in docs.columns if c != "text" and c not in _STATISTICS]
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^ \t-\r]")), lambda x: F.xxhash64(x))
    words = F.transform(F.filter(F.split(text, f"{_SPACES}+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    counted = docs.select(
        *kept, F.length(F.regexp_replace(text, f"{_SPACES}+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), words.alias("_words"))
    # A 3-word window's hash with its place in the low bits: equal windows are neighbours once
    # sorted. The longer a text, the more bits its places take.
    bits = F.length(F.bin(F.size("_words").cast("long"))).cast("int")
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.call_function(
        "shiftleft", F.xxhash64(_get("_words", i), _get("_words", i + 1), _get("_words", i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")))
    placed = (counted.withColumn("_bits", bits)
              .withColumn("_windows", F.sort_array(F.when(F.size("_words") >= 3, hashes).otherwise(F.array().cast("array<bigint>")))))

    def window(x: Column) -> Column:
        return F.call_function("shiftrightunsigned", x, F.col("_bits"))

    repeated = F.filter("_windows", lambda x, i: (
        F.coalesce(window(x) == window(_get("_windows", i - 1)), F.lit(False))
        | F.coalesce(window(x) == window(_get("_windows", i + 1)), F.lit(False))))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    found = placed.withColumn("_places", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask))))
    covered = F.transform("_places", lambda at, i: F.least(F.lit(3).cast("long"), F.coalesce(_get("_places", i + 1) - at, F.lit(3).cast("long"))))
    return found.select(
        *kept, F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"))


def _features(rows: DataFrame) -> DataFrame:
    """The statistics as rates; those with long tails on a logarithmic scale."""
    words = F.greatest("n_words", F.lit(1))
    return rows.withColumns({
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbols": F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))) / 2,
        "dup_lines": F.log1p(100 * F.col("n_dup_lines") / words) / 2,
        "repeats": F.col("n_repeat_words") / words,
    })


def _distance(rows: DataFrame) -> DataFrame:
    """``rows``, joined with their group's mean and Cholesky factor, and the squared ``distance``."""
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"root_{i}{j}") * F.col(f"_y{j}")
        rows = rows.withColumn(f"_y{i}", rest / F.col(f"root_{i}{i}"))
    squares = [F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(len(FEATURES))]
    return rows.withColumn("distance", sum(squares[1:], squares[0]))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group of ``rows``."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    out = rows.groupBy("group").agg(
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(FEATURES)),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov_{i}{j}") for i, j in pairs))
    for i, j in sorted(pairs, key=lambda p: (p[1], p[0])):
        rest = F.col(f"cov_{i}{j}") + (LEAST_VARIANCE if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"root_{i}{k}") * F.col(f"root_{j}{k}")
        out = out.withColumn(f"root_{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"root_{j}{j}"))
    return out.drop(*(f"cov_{i}{j}" for i, j in pairs))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``group`` of ``rows``."""
    # The small tables are stored, so that Spark knows their size and needn't shuffle the documents to join them.
    centre = stored(rows.groupBy("group").agg(*(F.percentile_approx(name, 0.5).alias(f"mean_{i}") for i, name in enumerate(FEATURES))), "centres")
    near = rows.join(centre, "group").withColumn("distance", sum(
        (F.pow(F.col(name) - F.col(f"mean_{i}"), 2) for i, name in enumerate(FEATURES)), F.lit(0.0)))
    for _ in range(STEPS):
        reach = stored(near.groupBy("group").agg(F.percentile_approx("distance", SUBSET).alias("reach")), "reaches")
        subset = near.join(reach, "group").where("distance <= reach").select("group", *FEATURES)
        estimate = stored(_estimate(subset), "estimates")
        near = _distance(rows.join(estimate, "group"))
    return estimate


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. Fixed
    rules reject texts of fewer than 50 words and those of which repeated 3-word windows cover
    more than half. The others are compared with those of their language and source, where null
    is a value of its own, or of their language if these are fewer than ``LEAST_GROUP``. Repeated rows count each, an empty table gives no rows.
    """
    counted = text_statistics(docs.select("doc_id", "text", F.struct(*GROUP).alias("_group")))
    named = {"group": F.to_json("_group"), "language": F.to_json(F.struct(F.col("_group.lang").alias("all_of")))}
    rows = stored(_features(counted.withColumns(named).drop("_group")).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))), "statistics")
    compared = rows.where("not base_failed")
    sizes = compared.groupBy("group", "language").agg(F.count("*").alias("held"))
    chosen = stored(sizes.select("group", F.when(F.col("held") < LEAST_GROUP, F.col("language")).otherwise(F.col("group")).alias("judged_by")), "groups")
    estimates = robust_estimates(compared.select(F.explode(F.array("group", "language")).alias("group"), *FEATURES))
    judged = _distance(rows.join(chosen, "group", "left").join(estimates.withColumnRenamed("group", "judged_by"), "judged_by", "left"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)
    return judged.select("doc_id", *_STATISTICS, "base_failed", kept.alias("kept"), "distance")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of all documents."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
