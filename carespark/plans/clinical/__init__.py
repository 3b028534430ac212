"""Jobs and reports for clinical records."""
