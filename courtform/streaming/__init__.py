"""Structured Streaming jobs that incrementally update a store.

A correction may arrive months after its game, so no job uses a watermark. Job state is persisted
in tables, and every micro-batch is idempotent.
"""
