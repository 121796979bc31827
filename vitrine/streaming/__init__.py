"""Streaming jobs: ingest, a warehouse following the stream, a live quality monitor."""
