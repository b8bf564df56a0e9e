"""Structured Streaming over landing zone files: sources, stateful operators, idempotent sinks."""
