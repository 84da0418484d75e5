"""Derive cohort, exposure, outcome and covariates from hospital records, one row per ICU stay."""
