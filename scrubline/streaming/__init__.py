"""Structured Streaming jobs over landed order lines and file notices."""
