"""Structured Streaming jobs over the transaction log.

Every query records its progress in a checkpoint folder, so a stopped job
restarts where it left off: file sinks are exactly-once, and state (counts,
seen alerts) lives in the checkpoint's state store.
"""
