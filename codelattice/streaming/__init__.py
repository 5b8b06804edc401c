"""Structured Streaming jobs: upsert sinks, monitors and the incremental parser."""
