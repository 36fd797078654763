"""Batch jobs that move orders from raw files through bronze and silver to gold."""
