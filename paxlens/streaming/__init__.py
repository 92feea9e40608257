"""Structured Streaming over the feed of incoming responses."""
