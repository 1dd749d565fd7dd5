"""Data quality checks for late, duplicate, changed or missing data in the export and fact table."""
