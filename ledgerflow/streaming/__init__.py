"""Continuous forms of the jobs (Structured Streaming), all checkpointed and replay-safe."""
