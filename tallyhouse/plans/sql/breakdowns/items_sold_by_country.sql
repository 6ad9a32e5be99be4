SELECT country, sum(quantity)::BIGINT AS total_sold_items
FROM wide_sales
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
