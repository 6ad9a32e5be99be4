WITH standings AS (
    SELECT customer_key, year_end::INT AS report_year, sum(sales_amount) AS spending,
           date_diff('month', min(order_date), max(order_date)) AS lifespan,
           if(spending > 5000 AND lifespan >= 12, 'VIP', if(spending <= 5000 AND lifespan <= 12, 'Regular', 'NEW')) AS segment
    FROM dated_sales JOIN generate_series(2019, 2024) years(year_end) ON order_year <= year_end
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key, year_end
)
SELECT now.report_year, coalesce(before.segment, 'none') AS previous_segment, now.segment AS customer_segment,
       count(*) AS total_customers
FROM standings now
LEFT JOIN standings before ON before.customer_key = now.customer_key AND before.report_year = now.report_year - 1
WHERE now.report_year >= 2020
GROUP BY ALL
