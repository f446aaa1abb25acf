"""Structured Streaming versions of the ingestion, reporting, training and scoring jobs."""
