"""Structured Streaming: exactly-once event ingest and the running counts
maintained from it."""
