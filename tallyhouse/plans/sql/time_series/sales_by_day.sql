SELECT order_date, sum(sales_amount)::BIGINT AS total_sales FROM dated_sales GROUP BY ALL ORDER BY 1
