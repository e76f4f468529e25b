"""Structured Streaming forms of the batch jobs, with checkpointed state and idempotent sinks."""
