"""Jobs and reports on pharmacy stock and searches."""
