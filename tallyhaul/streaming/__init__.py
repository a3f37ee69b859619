"""Structured Streaming jobs that keep report metrics up to date between runs.

Rows can arrive weeks late and must still be counted, so no job sets a watermark. Results do not depend on batch
size, arrival order, or restarts.
"""
