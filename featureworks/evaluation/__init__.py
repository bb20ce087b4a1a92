"""Evaluation metrics for scored DataFrames. Label and prediction arguments are keyword-only to prevent swaps."""
