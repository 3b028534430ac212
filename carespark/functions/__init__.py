"""Reusable column expressions: functions that take columns and return a column."""
