"""Structured Streaming jobs: export ingest and the running transaction rollup."""
