"""Transformations of DNA sequences and protein structures."""
