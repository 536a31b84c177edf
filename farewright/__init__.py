"""Prepare airfare quotes, train tree ensembles on them and monitor the models."""

__version__ = "0.1.0"
