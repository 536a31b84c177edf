"""Data quality checks and profiling for the quotes and their derived features."""
