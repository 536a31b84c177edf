"""Quote ingestion and export jobs for delivered files, per-origin extracts and fare history."""
