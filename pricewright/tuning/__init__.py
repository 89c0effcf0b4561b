"""Hyperparameter search and trial analysis."""
