"""adpulse: windowed click-through-rate analytics for ad-event topics on Spark.

The package is organised by role:

* ``sources``   - topic tables, file-backed topics, text captures and saved reports
* ``functions`` - column expressions shared by every job (decoding, windows, CTR)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (CTR, watermark audit,
  latency statistics, profiles, synthetic loads)
* ``plans``     - end-to-end batch jobs that read the topic tables and compose operators
* ``streaming`` - Structured Streaming jobs (CTR stream, capture, live latency)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
