"""Fare analytics by season, route, booking lead time and fare class."""
