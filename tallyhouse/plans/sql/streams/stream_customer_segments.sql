SELECT * RENAME (spending AS total_spending),
    if(spending > 5000 AND lifespan >= 12, 'VIP', if(spending <= 5000 AND lifespan <= 12, 'Regular', 'NEW')) AS customer_segment
FROM (
    SELECT sls_cust_id AS customer_id, count(*) AS order_lines, sum(sls_sales)::BIGINT AS spending,
           min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
           date_diff('month', first_order_date, last_order_date)::INT AS lifespan
    FROM silver_crm_sales_details
    WHERE sls_cust_id IS NOT NULL
    GROUP BY sls_cust_id
)
