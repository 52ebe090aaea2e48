"""Detect data quality issues in the extracts that the plan would otherwise silently accept."""
