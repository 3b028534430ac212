"""Jobs and reports on DNA sequences and protein structures."""
