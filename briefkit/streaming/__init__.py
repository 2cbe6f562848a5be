"""Incremental jobs: Structured Streaming with checkpointed progress."""
