"""Readers for the event tables and the raw line / Kafka ingest jobs."""
