"""Streaming jobs that incrementally update a stored result.

Rows can arrive weeks late and still count towards pay, so no job uses a watermark. Aggregates
whose key count grows only with AEs and weeks use Spark's state store. State that grows with event
volume is kept in stored tables, where each batch reads and writes only the affected partitions.
"""
