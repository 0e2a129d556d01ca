"""Reusable column expressions and ordered-sequence helpers."""
