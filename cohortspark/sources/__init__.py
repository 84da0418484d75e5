"""Readers for source tables and files, and storage for study output tables."""
