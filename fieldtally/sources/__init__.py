"""I/O for input tables, raw response pages, output tables and scratch storage."""
