"""Structured Streaming versions of incremental jobs, with checkpointed progress
and idempotent per-batch table writes."""
