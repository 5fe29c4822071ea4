"""Structured Streaming jobs over the trip feed: feature states, ingest and scoring."""
