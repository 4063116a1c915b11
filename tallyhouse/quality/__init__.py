"""Data quality checks, loader validation and comparisons between builds."""
