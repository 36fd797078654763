"""Data sources and sinks: export tables, the landing folder and stored tables."""
