"""Data quality checks for invalid, missing and duplicate data in the sheets."""
