"""Streaming jobs that incrementally update a stored table as source files arrive.

Each run processes the files added since the last run with the same ``output`` and returns the
stored table. Results are independent of arrival order, micro-batch boundaries and restarts.
There are no watermarks, because late data must never be dropped; instead, state is limited to one
small row per key.
"""
