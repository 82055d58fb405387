"""Bounds every append-mode CTR stream must satisfy over a stored topic.

With ``M`` the largest event time, a stream emits a row for each (campaign, window)
whose window ends at or before ``M - 5 s`` and that holds an on-time event (one that
arrived before the window closed); its counts lie between the on-time-only and the
all-event counts. Computed here with DuckDB directly from the stored messages.
"""

from adpulse.plans.ctr_sql import DECODED_EVENTS_SQL

BOUNDS_SQL = DECODED_EVENTS_SQL.replace("FROM ad_messages", "FROM {table}") + """
, timed AS (
  SELECT *, (event_time_ns // 10000000000 + 1) * 10000 AS wend_ms, event_time_ns // 1000000 AS event_ms,
         epoch_us("timestamp") AS arr_us
  FROM ev WHERE event_time_ns IS NOT NULL {extra}
), wins AS (SELECT DISTINCT wend_ms FROM timed
), closes AS (
  SELECT w.wend_ms, min(t.arr_us) AS close_us FROM wins w LEFT JOIN timed t ON t.event_ms >= w.wend_ms + 5000
  GROUP BY w.wend_ms
), lab AS (
  SELECT t.*, coalesce(t.arr_us <= c.close_us, false) AS on_time FROM timed t JOIN closes c USING (wend_ms)
)
SELECT campaign_id, wend_ms,
       count_if(event_type = 'view' AND on_time) AS views_lo, count_if(event_type = 'view') AS views_hi,
       count_if(event_type = 'click' AND on_time) AS clicks_lo, count_if(event_type = 'click') AS clicks_hi,
       count_if(on_time) AS on_time_events
FROM lab WHERE wend_ms <= (SELECT max(event_ms) FROM timed) - 5000
GROUP BY campaign_id, wend_ms
"""


def stream_bounds(con, table="ad_messages", strict=False):
    extra = ""
    if strict:
        extra = ("AND campaign_type = 'VARCHAR' AND insertion_time_ms IS NOT NULL AND list_has_all(['user_id', "
                 "'ad_id', 'campaign_id', 'event_type', 'event_time_ns', 'insertion_time_ms'], keys)")
    rows = con.execute(BOUNDS_SQL.format(table=table, extra=extra)).fetchall()
    return {(r[0], r[1]): r[2:] for r in rows}


def check_stream_rows(rows, bounds):
    """rows: iterable of (campaign_id, window_end_ms, views, clicks). Returns a list of problems."""
    problems = []
    seen = set()
    for campaign, wend, views, clicks in rows:
        key = (campaign, wend)
        if key in seen:
            problems.append(("repeated", key))
        seen.add(key)
        b = bounds.get(key)
        if b is None:
            problems.append(("unexpected", key))
            continue
        vlo, vhi, clo, chi, _ = b
        if not (vlo <= views <= vhi and clo <= clicks <= chi):
            problems.append(("counts", key, views, clicks, b))
    for key, b in bounds.items():
        if b[4] > 0 and key not in seen:
            problems.append(("missing", key))
    return problems
