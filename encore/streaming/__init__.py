"""Structured Streaming versions of ingestion, item statistics, top tracks and ratings."""
