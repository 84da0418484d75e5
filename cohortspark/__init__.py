"""Cohort studies and treatment-effect estimation as Spark jobs."""

__version__ = "0.2.0"
