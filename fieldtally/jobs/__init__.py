"""Batch jobs. Each reads from a `Warehouse`, publishes tables to it, and is safe to rerun."""
