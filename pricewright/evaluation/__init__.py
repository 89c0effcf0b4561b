"""Evaluation metrics, residual diagnostics, prediction intervals and cross-validation."""
