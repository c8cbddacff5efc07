"""Readers, declared schemas, ingest checks and sinks."""
