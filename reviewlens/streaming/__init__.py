"""Structured Streaming over the review feed: ingest, upserts and running aggregates."""
