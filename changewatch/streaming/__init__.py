"""Structured Streaming forms of the monitor.

Every stream checkpoints its progress and writes through ``foreachBatch``
into cycle folders named by the batch ID, so a batch replayed after a
failure replaces its own output and a restart neither loses nor repeats
results.
"""
