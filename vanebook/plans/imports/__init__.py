"""Validation, key assignment and loading of raw registry imports."""
