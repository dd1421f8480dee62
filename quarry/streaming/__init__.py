"""Structured Streaming jobs: the telemetry monitor and keyed upserts, all checkpointed for restart."""
