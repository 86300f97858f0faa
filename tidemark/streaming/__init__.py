"""Structured Streaming jobs with checkpointed, exactly-once batch outputs."""
