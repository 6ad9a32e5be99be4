WITH cohorts AS (
    SELECT customer_key, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM dated_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention,
       sum(sales_amount)::BIGINT AS total_sales
FROM dated_sales JOIN cohorts USING (customer_key)
GROUP BY 1, 2, 3
