"""Fare model serving: model persistence, quote scoring and promotion to production."""
