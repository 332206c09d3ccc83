"""Validation, loading and merging of delivered files and correction feeds."""
