"""Structured Streaming jobs. Each stores its tables and its checkpoint in a single folder."""
