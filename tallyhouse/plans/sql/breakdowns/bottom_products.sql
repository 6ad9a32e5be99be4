SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue
FROM wide_sales
GROUP BY ALL
ORDER BY 2 NULLS FIRST, 1 NULLS FIRST
LIMIT 5
