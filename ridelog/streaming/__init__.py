"""Structured Streaming jobs: processors with checkpointed progress,
event-time windows, stream joins, keyed state and idempotent upserts."""
