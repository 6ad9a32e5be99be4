SELECT customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_revenue
FROM wide_sales
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1 NULLS FIRST
