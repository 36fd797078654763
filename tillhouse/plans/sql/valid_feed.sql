SELECT * FROM order_feed
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND region IS NOT NULL
  AND product IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
