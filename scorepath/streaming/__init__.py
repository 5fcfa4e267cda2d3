"""Structured Streaming jobs that update tables incrementally.

No job uses a watermark, because late data must always be counted. Results are independent of arrival order, batch
boundaries and restarts. Per-player and per-station aggregates use Spark's state store. Per-period aggregates would
cause unbounded state growth, so they are kept in the output table, and each batch reads only the affected periods.
"""
