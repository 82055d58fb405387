"""Column expressions shared by all jobs."""

from adpulse.functions.events import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    ctr,
    decode_event_struct,
    event_time,
    expand_once,
    floor_div,
    interval_ms,
    message_text,
    millis,
    tumbling_window,
    window_end_ms,
    window_time,
)

__all__ = [
    "EVENT_FIELDS", "EVENT_SCHEMA", "ctr", "decode_event_struct", "event_time", "expand_once", "floor_div",
    "interval_ms", "message_text", "millis", "tumbling_window", "window_end_ms", "window_time",
]
