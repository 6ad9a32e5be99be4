-- Every fact row with all attributes of its customer and product.
SELECT *, year(order_date)::INT AS order_year, date_trunc('month', order_date)::DATE AS month_start
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
