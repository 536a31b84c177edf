"""Transform raw quotes into model input."""
