"""Structured Streaming jobs that process extracts as they arrive.

Rows can arrive months late and must still be processed, so no job uses a watermark. Each job
produces the same result regardless of micro-batch boundaries or the number of restarts.
"""
