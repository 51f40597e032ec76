"""Structured Streaming jobs that incrementally update stored tables.

Transactions can arrive months late. Late data is always included, except by the month-close job,
which sets a watermark to finalize months. State is kept per aggregate, never per transaction, and
each micro-batch writes only the rows it changed.
"""
