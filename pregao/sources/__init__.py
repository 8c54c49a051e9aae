"""Typed table readers, ingest jobs and sinks."""
