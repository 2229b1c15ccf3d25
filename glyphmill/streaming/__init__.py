"""Structured Streaming jobs. Each can be stopped at any point and restarted without data loss.

None of them sets a watermark, so late-arriving rows are never dropped.
"""
