SELECT
    product_id, product_name, cost, price, product_line, subcategory, start_date,
    date_diff('month', start_date, DATE '2025-01-01')::INT AS product_age, maintenance,
    count(DISTINCT customer_key) AS total_customers, count(DISTINCT order_number) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity_sold, sum(sales_amount)::BIGINT AS total_sales,
    if(total_sales >= 500000, 'High-performer', if(total_sales >= 200000, 'Mid-RAGE', 'low-performer'))
        AS product_performance,
    if(total_orders = 0, 0, total_sales // nullif(total_orders, 0)) AS avg_order_revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    date_diff('month', first_order_date, last_order_date)::INT AS lifespan,
    total_sales // if(lifespan = 0, 1, lifespan) AS average_monthly_revenue,
    date_diff('month', last_order_date, DATE '2025-01-01')::INT AS recency
FROM wide_sales
GROUP BY product_id, product_name, cost, price, product_line, subcategory, start_date, maintenance
