"""Fare model training, tuning and diagnostics."""
