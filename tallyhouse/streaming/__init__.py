"""Streaming jobs that incrementally update tables from feeds.

Order versions and stock movements must be applied however late they arrive, so those streams have no watermark by
default and use the output table as their state. The touchpoint and scan streams use Spark's state store (see `state`).
All batch writes are idempotent, so restarts and redeliveries are safe.
"""
