"""Structured Streaming variants of the FX upsert and the indicator append."""
