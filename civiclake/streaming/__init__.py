"""Fault-tolerant Structured Streaming jobs that update warehouse tables incrementally."""
