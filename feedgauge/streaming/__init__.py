"""Structured Streaming versions of the time series, alerting, dashboard and ingestion jobs.

Each ``start_`` function starts its queries and returns them. The queries checkpoint to the `state`
directory, which must be on shared storage, and resume from it after a restart. If `every` is set, they
keep running with that trigger interval; otherwise they process the available input and stop.
"""
