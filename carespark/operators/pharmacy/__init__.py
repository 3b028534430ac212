"""Transformations for stores, stock reports and medicine searches."""
