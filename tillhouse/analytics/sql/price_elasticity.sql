SELECT product, count(*) AS total_orders,
    round(regr_slope(ln(quantity), ln(unit_price)), 6) AS elasticity,
    round(regr_intercept(ln(quantity), ln(unit_price)), 6) AS intercept,
    if(count(DISTINCT quantity) > 1, round(regr_r2(ln(quantity), ln(unit_price)), 6), NULL)
        AS r_squared
FROM clean_orders GROUP BY product HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1
