"""Structured Streaming jobs that keep stored tables up to date.

Each function takes a streaming DataFrame and returns a writer that is ready to start. Micro-batch
writes are incremental and idempotent, so restarting from the checkpoint neither loses nor
duplicates rows. No job uses a watermark, because late rows must never be dropped.
"""
