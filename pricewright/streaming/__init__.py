"""Structured Streaming jobs that keep prices and error metrics up to date."""
