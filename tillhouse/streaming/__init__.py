"""Structured Streaming jobs that incrementally update tables as orders and order lines arrive.

Rows can reach the source days to months late and must still be counted, so no job uses a watermark. Jobs
whose state is bounded by the number of dates use Spark's state store. Jobs whose state grows with order
volume persist it in batch tables, which use storage rather than executor memory.
"""
