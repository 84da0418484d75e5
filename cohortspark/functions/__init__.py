"""Native column expressions (no UDFs) for timestamps, text, clinical formulas and statistics."""
