"""Structured Streaming jobs that keep tables in a ``Store`` up to date.

Job state is kept in tables in the same store and committed atomically with the output. Spark's
built-in stateful operators are unsuitable: a watermark drops the weeks-late readings that these
jobs must keep, and per-key state causes skew by routing all of a busy chamber's rows to one task.
"""
