"""Audits for missing, late, duplicate or anomalous data in ingested files and orders."""
