"""Readers and writers for folders, archives, bundles and tables."""
