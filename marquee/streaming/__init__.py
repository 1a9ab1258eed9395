"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off without losing or repeating rows.  The jobs run
with ``availableNow`` triggers (drain what has arrived, then stop), which
suits scheduled incremental runs; a continuous deployment passes its own
trigger.
"""
