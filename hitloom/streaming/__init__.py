"""Structured Streaming jobs over incoming log lines.

By default no job sets a watermark: late data is never dropped, and results match those of
the batch jobs regardless of micro-batch sizes and restarts.
"""
