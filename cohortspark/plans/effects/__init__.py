"""Unadjusted comparisons of the treatment arms in the full cohort. No covariates are required."""
