"""Structured Streaming jobs: landed batches read as file streams, restart-safe sinks."""
