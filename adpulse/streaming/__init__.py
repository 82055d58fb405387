"""Structured Streaming jobs: the CTR stream in both wire formats, topic capture,
live latency and clean ingestion."""
