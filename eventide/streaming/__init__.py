"""Structured Streaming forms of the jobs: sources, restart-safe sinks and per-key state."""
