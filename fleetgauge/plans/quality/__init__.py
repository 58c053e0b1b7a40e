"""Data quality checks that explain dropped, duplicated and mismatched records in the two main reports."""
