WITH calendar AS (
    SELECT min(order_date) AS first_day, unnest(generate_series(first_day, max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM fact_sales
)
SELECT day AS order_date,
       coalesce(sum(sales_amount) FILTER (fact_sales.order_date = day), 0)::BIGINT AS total_sales,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_30d,
       sales_30d / least(day - first_day + 1, 30) AS moving_average,
       count(DISTINCT customer_key) AS customers_30d
FROM calendar LEFT JOIN fact_sales ON fact_sales.order_date BETWEEN day - 29 AND day
GROUP BY day, first_day
