"""Structured Streaming jobs over the inbox folder and over landed responses."""
