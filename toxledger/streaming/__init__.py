"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in a folder.

Registries send reports more than a year late, so late data is never dropped, even where a watermark
bounds the state. Results are independent of micro-batch boundaries and, except for the sequential
test, of arrival order.
"""
