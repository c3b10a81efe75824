"""Structured Streaming jobs: incremental tick loads and continuously maintained reports.

Every job checkpoints its progress and state, so a stop and restart neither loses nor repeats input.
Run them with ``trigger(availableNow=True)`` to process everything available and stop, or with a
processing-time trigger to keep them running.
"""
