SELECT
    customer_key, customer_number, concat(first_name, ' ', last_name) AS customer_name,
    (2025 - year(birthdate))::INT AS age,
    CASE WHEN age <= 19 THEN 'UNDER 20' WHEN age <= 29 THEN '20 - 29' WHEN age <= 39 THEN '30 - 39'
         WHEN age <= 49 THEN '40 - 49' ELSE '50 and above' END AS age_group,
    if(spending > 5000 AND lifespan >= 12, 'VIP', if(spending <= 5000 AND lifespan <= 12, 'Regular', 'NEW')) AS customer_segment,
    last_order_date, date_diff('month', last_order_date, DATE '2025-01-01')::INT AS recency,
    total_orders, spending AS total_sales, total_quantity, total_products, lifespan,
    if(spending = 0, 0, spending // nullif(total_orders, 0)) AS avg_order_value,
    spending // greatest(lifespan, 1) AS avg_monthly_spend
FROM (
    SELECT customer_key, customer_number, first_name, last_name, birthdate,
           max(order_date) AS last_order_date,
           date_diff('month', min(order_date), max(order_date))::INT AS lifespan,
           sum(sales_amount)::BIGINT AS spending, sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT product_key) AS total_products
    FROM dated_sales
    GROUP BY ALL
)
