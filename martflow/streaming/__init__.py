"""Structured Streaming jobs over the transaction and landing feeds."""
