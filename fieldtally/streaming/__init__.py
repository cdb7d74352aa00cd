"""Structured Streaming jobs that update tables incrementally as files land.

No job uses a watermark: an observation may be uploaded or edited years late and must still count.
Each produces the same table regardless of input order and batching, and resumes after a restart.
"""
