SELECT (below + 1)::BIGINT AS gap_start, (above - 1)::BIGINT AS gap_end,
    (above - below - 1)::BIGINT AS missing_count
FROM (SELECT order_id::HUGEINT AS below, lead(order_id) OVER (ORDER BY order_id) AS above
      FROM order_feed)
WHERE above - below > 1
