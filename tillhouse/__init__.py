"""A retail sales lakehouse on PySpark: raw CSV exports to bronze, silver and gold tables."""

from tillhouse.session import build_session

__all__ = ["build_session"]
