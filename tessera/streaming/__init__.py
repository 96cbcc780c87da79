"""Structured Streaming jobs: capture, exactly-once appends and merged totals."""
