"""Structured Streaming jobs that keep a store's tables up to date.

Corrections can arrive arbitrarily late, so no job uses a watermark or drops late data. Each job
checkpoints inside the store and handles redelivered micro-batches idempotently.
"""
