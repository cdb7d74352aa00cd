"""Ingest, score and rank wildlife observations for field contests, on Apache Spark."""

__version__ = "0.1.0"
