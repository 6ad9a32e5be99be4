SELECT month_start AS order_month, count(*) AS shipped_lines,
       quantile_cont(shipping_date - order_date, 0.5) AS median_days,
       quantile_cont(shipping_date - order_date, 0.95) AS p95_days,
       count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM wide_sales
WHERE shipping_date >= order_date
GROUP BY ALL
ORDER BY 1
