SELECT * EXCLUDE (order_date) FROM sales_by_month ORDER BY 1, 2
