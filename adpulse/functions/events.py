"""Expressions over ad events and messages.

Times are integers: event time is epoch nanoseconds, insertion and emission
clocks are epoch milliseconds. Windows are computed with integer arithmetic so
an event 1 ns before a boundary stays in the earlier window.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six fields of an ad event, in wire order.
EVENT_FIELDS = ("user_id", "ad_id", "campaign_id", "event_type", "event_time_ns", "insertion_time_ms")

EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time_ns", T.LongType()),
    T.StructField("insertion_time_ms", T.LongType()),
])

_UNITS_MS = {"millisecond": 1, "ms": 1, "second": 1000, "s": 1000, "minute": 60_000, "min": 60_000,
             "hour": 3_600_000, "h": 3_600_000, "day": 86_400_000, "d": 86_400_000}


def interval_ms(spec: str | int) -> int:
    """Milliseconds in an interval such as ``"10 seconds"`` (an int is already ms)."""
    if isinstance(spec, int):
        return spec
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", spec)
    unit = match.group(2).lower() if match else ""
    unit = unit if unit in _UNITS_MS else unit.removesuffix("s")
    if unit not in _UNITS_MS:
        raise ValueError(f"unsupported interval: {spec!r}")
    return int(match.group(1)) * _UNITS_MS[unit]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(col: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL."""
    return _col(col).cast("string")


def json_objects(text: Column, schema: T.StructType) -> Column:
    """The text's one JSON object, decoded in a single parse; NULL for anything else.

    The text is read as part of an array, so text after the object, a second object or an
    unclosed one changes the array's length. A text with a ``]`` could close the array itself, so
    it is also counted behind another object. Invalid UTF-8 is not JSON.
    """
    alone = ~text.contains("]") | (F.json_array_length(F.concat(F.lit("[{},"), text, F.lit("]"))) == 2)
    parts = F.from_json(F.concat(F.lit("["), F.when(F.is_valid_utf8(text) & alone, text), F.lit(",{}]")),
                        T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.get(F.get(F.filter(F.array(parts), lambda p: F.size(p) == 2), F.lit(0)), F.lit(0))


def epoch_millis_time(ms: str | Column) -> Column:
    """The timestamp of an epoch number in milliseconds; NULL outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(_col(ms).between(-62_135_596_800_000, 253_402_300_799_999), _col(ms)))


def expand_once(struct: Column) -> Column:
    """Expand a computed struct into top-level columns through a one-row generator.

    Catalyst pushes a filter on a projected field below its projection and inlines
    the expression, so a filter on a decoded field would decode every message a
    second time. Fields produced by a generator are not inlined: the struct
    (typically a JSON decode) is evaluated exactly once per row.
    """
    return F.inline(F.array(struct))


def decode_event_struct(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """Permissive decode of one JSON object into the event struct.

    Missing, null, quoted or fractional numbers give NULL; a non-string value in a
    string field gives its JSON text; anything that is not one object gives all NULL.
    """
    return json_objects(text, schema)


def floor_div(col: str | Column, divisor: int) -> Column:
    """Exact integer floor division of a long (also for negative values)."""
    c, d = _col(col).cast("long"), F.lit(divisor)
    return F.call_function("div", c, d) - F.when(c % d < 0, F.lit(1)).otherwise(F.lit(0))


def event_time(ns: str | Column = "event_time_ns", unit: str = "ns") -> Column:
    """Event time as a timestamp from an epoch number.

    ``unit="ns"`` (the event schema): nanoseconds div 1000 microseconds since the
    epoch. ``"us"``, ``"ms"`` and ``"s"`` read other epoch units, as some debugging
    tools write whole or fractional seconds.
    """
    c = _col(ns)
    if unit == "ns":
        return F.timestamp_micros(F.call_function("div", c.cast("long"), F.lit(1000)))
    if unit == "us":
        return F.timestamp_micros(c.cast("long"))
    if unit == "ms":
        return F.timestamp_millis(c.cast("long"))
    if unit == "s":
        return F.timestamp_seconds(c)
    raise ValueError("unit is one of ns, us, ms, s")


def window_time(ns: str | Column = "event_time_ns") -> Column:
    """Event time rounded down to the microsecond, used to assign windows.

    Identical to :func:`event_time` for times after 1970; it rounds down rather than
    toward zero so window arithmetic stays exact for every long.
    """
    return F.timestamp_micros(floor_div(ns, 1000))


def millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.unix_millis(_col(ts))


def tumbling_window(ts: str | Column, size: str) -> Column:
    """Epoch-aligned ``[start, end)`` window struct of a timestamp; NULL times join none."""
    return F.window(ts, size)


def window_end_ms(ns: str | Column, size_ms: int) -> Column:
    """End (exclusive, epoch ms) of the tumbling window holding an event-time in ns."""
    return (floor_div(ns, size_ms * 1_000_000) + F.lit(1)) * F.lit(size_ms)


def ctr(clicks: str | Column = "clicks", views: str | Column = "views", on_zero_views: str = "null") -> Column:
    """Clicks divided by views as a double; NULL (or 0.0) when there are no views."""
    ratio = F.try_divide(_col(clicks).cast("double"), _col(views).cast("double"))
    if on_zero_views == "zero":
        return F.coalesce(ratio, F.lit(0.0))
    if on_zero_views != "null":
        raise ValueError("on_zero_views is 'null' or 'zero'")
    return ratio
