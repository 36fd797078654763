"""Data-quality checks on raw records and raw files, where every value is still a string."""
