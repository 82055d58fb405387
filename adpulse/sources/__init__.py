"""Readers and writers: topic tables, file-backed topics, text captures, reports."""
