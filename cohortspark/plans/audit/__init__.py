"""Data quality checks and profiles of the source tables, for review before running a study."""
