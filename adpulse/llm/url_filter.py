"""URL filtering: host and path rules first, then a list of blocked addresses.

The list is looked up in two steps. A blocked Bloom filter, 256 bits to a block and one bit
of each of its four words per address, passes the pages that may be listed; a hash join with
the list itself then removes the false positives. Both are plain DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: (verdict, host, start of the path): a rule holds for its host and all subdomains.
Rule = tuple[str, str, str]

RULES: list[Rule] = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
                     ("allow", "com", "/fr/"), ("block", "com", "/de/")]

#: Whole words in a host name that tell of unwanted pages, by what such hosts offer.
UNWANTED = {
    "gambling": ("casino", "casinos", "bet", "bets", "betting", "poker", "slots"),
    "medicines": ("pill", "pills", "viagra", "cialis"),
    "adult content": ("adult", "porn", "sex", "xxx"),
    "advertising": ("ads", "adserver", "tracker"),
    "link farms": ("spam",),
}
_UNWANTED_HOST = "(^|[^a-z])(" + "|".join(w for words in UNWANTED.values() for w in words) + ")([^a-z]|$)"

#: Listed addresses for one block of the filter: 16 bits each.
ADDRESSES_PER_BLOCK = 16
_WORDS = 4
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for null and without ``://``."""
    host = F.translate(F.regexp_extract(url, _ADDRESS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def canonical_address(url: Column) -> Column:
    """The address without scheme, ``www.``, fragment, tracking parameters, ``.html`` and last slash."""
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    path = F.regexp_replace(path_of(url), r"(\.html?|/+)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    own = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[^=]*|ref)(=|$)")))
    return F.concat(host, path, F.when(F.size(own) > 0, F.concat(F.lit("?"), F.array_join(own, "&"))).otherwise(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of a short list of rules that fits, as ``text`` and ``verdict``; else null."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("text"), F.lit(verdict).alias("verdict")))
            for verdict, name, start in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length: int, text: string, verdict: string>")


def _bits(address: Column) -> list[Column]:
    """One set bit for each word of the address's block."""
    bits = F.xxhash64(F.lit("bits"), address)
    places = [F.shiftrightunsigned(bits, 6 * k).bitwiseAND(63).cast("int") for k in range(_WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """The filter's blocks that have bits: ``block``, ``word0`` to ``word3``."""
    words = [w.alias(f"word{k}") for k, w in enumerate(_bits(F.col("address")))]
    rows = addresses.select(F.pmod(F.xxhash64("address"), F.lit(blocks)).alias("block"), *words)
    return rows.groupBy("block").agg(*(F.bit_or(f"word{k}").alias(f"word{k}") for k in range(_WORDS)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (with ``url``) and their ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides. Without one, a page is blocked if its canonical address
    is in ``listed`` (``address``), else allowed. Null urls and urls without ``://`` have empty
    parts and are allowed; null and repeated addresses in the list don't matter, nor does an
    empty list. Repeated pages get equal results. Columns named like the new ones are replaced.
    """
    listed = listed.where("address is not null").select("address").distinct()
    blocks = listed.count() // ADDRESSES_PER_BLOCK + 1
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    asked = ruled.withColumn("_address", F.when(F.col("_rule").isNull() & (F.col("host") != ""), canonical_address(F.col("url"))))
    # Which addresses may be listed is asked once each, so a page that occurs often is no hot key.
    once = asked.where("_address is not null").select(F.col("_address").alias("address")).distinct()
    bits = [F.col(f"word{k}").bitwiseAND(bit) == bit for k, bit in enumerate(_bits(F.col("address")))]
    maybe = (once.withColumn("block", F.pmod(F.xxhash64("address"), F.lit(blocks)))
             .join(bloom_filter(listed, blocks), "block").where(bits[0] & bits[1] & bits[2] & bits[3]))
    found = maybe.join(listed, "address", "left_semi").select(F.col("address").alias("_address"), F.lit(True).alias("_listed"))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_listed"), "block").otherwise("allow"))
    return (asked.join(found, "_address", "left")
            .select(*kept, "host", "path", F.col("_rule.text").alias("rule"), verdict.alias("verdict")))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter over all pages. Addresses on hosts whose name has a word of ``UNWANTED`` make the list."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    listed = pages.where(host_of(F.col("url")).rlike(_UNWANTED_HOST)).select(canonical_address(F.col("url")).alias("address"))
    return judge_urls(pages, listed, RULES).drop("url")
