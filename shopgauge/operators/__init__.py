"""Reusable DataFrame operators: cleaning, distributed ranking and data quality."""
