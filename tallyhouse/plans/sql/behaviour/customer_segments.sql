SELECT
    customer_key, spending AS total_spending, lifespan,
    if(spending > 5000 AND lifespan >= 12, 'VIP', if(spending <= 5000 AND lifespan <= 12, 'Regular', 'NEW')) AS customer_segment,
    if(lifespan >= 12 AND spending IS NOT NULL, if(spending > 5000, 'VIP', 'Regular'), 'NEW') AS documented_segment
FROM (
    SELECT customer_key, sum(sales_amount)::BIGINT AS spending,
           date_diff('month', min(order_date), max(order_date))::INT AS lifespan
    FROM fact_sales
    GROUP BY ALL
)
