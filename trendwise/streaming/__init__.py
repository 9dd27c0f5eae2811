"""Structured Streaming jobs: landed log files or topic records to counts and rankings."""
