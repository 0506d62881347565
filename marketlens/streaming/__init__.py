"""Structured Streaming versions of the incremental rollups.

Each job reads a raw table as a file stream, keeps running aggregates in checkpointed state,
and writes every micro-batch's updated rows to ``<table>/batch_id=<n>`` through
``foreachBatch``. A replayed batch overwrites its own folder, so a stop and restart neither
loses nor double counts rows; the current result is, per key, the row of the latest batch.
"""
