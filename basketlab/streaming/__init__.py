"""Structured Streaming jobs that update tables incrementally and serve lookups.

None of them uses a watermark, so late data is never dropped. The final tables match the batch
jobs' output regardless of arrival order, micro-batch boundaries and restarts.
"""
