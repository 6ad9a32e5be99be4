WITH years AS (
    SELECT order_year, sum(sales_amount) AS sales, sum(price) // nullif(count(price), 0) AS mean_price
    FROM dated_sales
    GROUP BY ALL
)
SELECT make_date(this.order_year, 1, 1) AS order_date, this.sales::BIGINT AS total_sales,
       sum(so_far.sales)::BIGINT AS running_total_sales,
       (sum(so_far.mean_price) // nullif(count(so_far.mean_price), 0))::BIGINT AS moving_average
FROM years this JOIN years so_far ON so_far.order_year <= this.order_year
GROUP BY ALL
ORDER BY 1
