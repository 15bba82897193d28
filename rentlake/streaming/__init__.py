"""Structured Streaming jobs over arriving bronze rows and result pages."""
