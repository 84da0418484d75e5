"""The cohort study applied to a product event log, with signups instead of ICU stays."""
