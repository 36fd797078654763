SELECT * FROM gold_store_performance
