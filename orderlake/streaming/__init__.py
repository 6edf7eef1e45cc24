"""Structured Streaming jobs that incrementally update the bronze, silver and gold layers.

No job uses a watermark, because corrections can arrive arbitrarily late. On restart, Spark replays the micro-batch
that was in progress, so every sink here is idempotent.

A job's source must be an append-only folder. A table whose files are rewritten by upserts is not a valid source.
"""
