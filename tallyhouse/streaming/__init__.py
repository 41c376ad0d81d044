"""Structured Streaming versions of the batch transformations.

No stream uses a watermark, so late rows are never dropped. Each stream checkpoints its progress in
the warehouse and resumes after a restart without losing or duplicating rows. The functions that
start streams return the running queries, which callers can stop or pass to `sinks.wait_for`.
"""
