SELECT customer_segment, count(customer_key) AS total_customers
FROM customer_segments
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
