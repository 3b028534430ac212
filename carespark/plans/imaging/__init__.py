"""Medical imaging jobs and reports."""
