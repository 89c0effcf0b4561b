"""Pipeline runs configured by JSON plans instead of code."""
