"""Personal data in texts: patterns propose spans, validators confirm them, context decides the rest.

Four kinds are confirmed by their form alone: e-mail addresses, IPv4 addresses, payment card
numbers (Luhn) and international phone numbers. Bank account numbers (IBAN) must have the
length that their country sets and pass the mod-97 check. Weaker forms, national phone numbers
and social security numbers, start with a low score that words nearby raise or lower; they
count from ``MIN_SCORE`` on.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_texts

MIN_SCORE = 0.5

#: Characters on each side of a span in which context words count.
CONTEXT = 40


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``score`` holds without context; each kind of context word
    nearby adds or takes ``shift``."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float = 1.0
    helps: re.Pattern | None = None
    hurts: re.Pattern | None = None
    shift: float = 0.4
    digits: bool = True  # whether there is none without a digit


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    found = re.compile(pattern).finditer
    return lambda text: (m.span() for m in found(text))


_DIGIT = re.compile("[0-9]")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @, so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


#: Characters in an account number of each country, those that use the format unregistered included.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}(?=[ ]?[A-Z0-9]{4})")
_IBAN_REST = {n: re.compile(f"(?:[ ]?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f"[ ]?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + "(?![0-9])")
              for n in set(_IBAN_LENGTHS.values())}


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country sets, whatever word or number follows. After
    one whose check digits are wrong, the search goes on within it."""
    end = 0
    for start in _IBAN_START.finditer(text):
        if start.start() < end or start[1] not in _IBAN_LENGTHS:
            continue
        rest = _IBAN_REST[_IBAN_LENGTHS[start[1]]].match(text, start.end())
        if rest and mod_97(text[start.start():rest.end()].replace(" ", "")):
            end = rest.end()
            yield start.start(), end


def _words(*words: str) -> re.Pattern:
    return re.compile(r"\b(" + "|".join(words) + r")\b", re.IGNORECASE)


#: Kinds whose form is proof enough, in the order in which their spans are listed.
PROVEN = (
    Kind("email", _emails, lambda s: True, digits=False),
    # A run of digits is tried from its start alone: later starts fail where the first does.
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++"), lambda s: 13 <= len(d := digits_of(s)) <= 19 and luhn(d)),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 9 <= len(digits_of(s)) <= 15),
)

_NOT_A_NUMBER = _words("isbn", "order", "invoice", "version", "serial", "ticket", "page")

#: Kinds that need a check sum or context.
WEIGHED = (
    Kind("iban", _ibans, lambda s: True),
    Kind("national_phone", _matches(r"(?<![\w+.)-])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![\w-])"),
         lambda s: True, 0.3, _words("phone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"), _NOT_A_NUMBER),
    Kind("ssn", _matches(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
         lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000",
         0.3, _words("ssn", "social security", "tax id", "taxpayer"), _NOT_A_NUMBER),
)


def find_spans(text: str, kinds: tuple[Kind, ...] = PROVEN + WEIGHED, min_score: float = MIN_SCORE) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, by kind and then start, in code points.

    Spans of a kind never overlap; a weighed span that overlaps a proven one is left out.
    """
    found: list[tuple[str, int, int, float]] = []
    proven: list[tuple[int, int]] = []
    has_digit = _DIGIT.search(text) is not None
    for kind in kinds:
        if kind.digits and not has_digit:
            continue
        for start, end in kind.find(text):
            if not kind.valid(text[start:end]):
                continue
            score = kind.score
            if kind.helps or kind.hurts:
                near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
                score += kind.shift * bool(kind.helps and kind.helps.search(near))
                score -= kind.shift * bool(kind.hurts and kind.hurts.search(near))
            if score < min_score or kind not in PROVEN and any(a < end and start < b for a, b in proven):
                continue
            found.append((kind.name, start, end, round(score, 3)))
            if kind in PROVEN:
                proven.append((start, end))
    return found


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in each text.

    Null and empty texts have no spans. Repeated rows and null ``doc_id`` are kept as they
    are, other columns are ignored, an empty table gives no rows.
    """
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(text or "")]
                 for text in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _SPAN_TYPE)], names=["doc_id", "spans"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), each, f"doc_id long, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    All columns stay; a null text stays null. ``n_chars`` follows the text where there is one.
    """
    names = docs.columns
    at = names.index("text")

    def masked(text: str | None) -> str | None:
        if not text or not (spans := find_spans(text)):
            return text
        out, end = [], 0
        for kind, start, stop, _ in sorted(spans, key=lambda s: s[1]):
            if start >= end:
                out += [text[end:start], f"<{kind}>"]
            end = max(end, stop)
        return "".join([*out, text[end:]])

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(batch.columns)
        columns[at] = pa.array(map(masked, batch["text"].to_pylist()), pa.string())
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    out = map_texts(docs, each, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in names else out


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four proven kinds, a checksum of where
    they are, and the list of all spans."""
    spans = personal_spans(read_table(spark, tables_dir, "documents"))
    proven = F.filter("spans", lambda s: s.kind.isin(*[k.name for k in PROVEN]))

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == name)).cast("long").alias(f"n_{name}")

    return spans.select("doc_id", *(count(k.name) for k in PROVEN), F.sha2(listed(proven).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
