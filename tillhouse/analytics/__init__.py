"""Sales analyses beyond the gold tables. Each takes a DataFrame of orders, such as silver."""
