SELECT region, len(shares) AS store_count, shares[1] AS top_store_share,
    list_sum(shares[:(len(shares) + 9) // 10]) AS top_decile_share,
    list_sum([a * a FOR a IN shares]) AS hhi,
    list_sum([list_sum([abs(a - b) FOR b IN shares]) FOR a IN shares]) / 2 / len(shares) AS gini
FROM (
    SELECT region, list(share ORDER BY share DESC) AS shares
    FROM (
        SELECT region,
            sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY region), 0) AS share
        FROM clean_orders WHERE store_id IS NOT NULL GROUP BY region, store_id)
    GROUP BY region)
