"""Structured Streaming versions of ingest, master upsert, counts and scoring."""
