"""Streaming jobs that incrementally update tables as feed data arrives.

Rows can arrive weeks late and duplicates can arrive at any time, so no job sets a watermark or
drops rows. State that grows with history is kept in Parquet tables rather than the state store, and
each micro-batch reads only the subset it affects. Applying a batch is idempotent, which makes it
safe to restart from the checkpoint.
"""
