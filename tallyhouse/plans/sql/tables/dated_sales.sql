SELECT * FROM wide_sales WHERE order_date IS NOT NULL
