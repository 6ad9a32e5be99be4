SELECT customer_key, first_name, last_name, count(DISTINCT order_number) AS total_orders
FROM wide_sales
GROUP BY ALL
ORDER BY 4, 1 NULLS FIRST
LIMIT 3
