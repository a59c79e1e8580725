"""Tabular machine learning: features, splits, models, metrics and diagnostics."""
