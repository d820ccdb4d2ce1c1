"""Structured Streaming ingestion of raw order and customer lines and live summaries."""
