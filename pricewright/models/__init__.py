"""Preprocessing, estimators and model persistence."""
