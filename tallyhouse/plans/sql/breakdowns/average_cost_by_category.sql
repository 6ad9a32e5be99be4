SELECT category, (sum(cost) // count(*))::BIGINT AS average_cost
FROM dim_products
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
