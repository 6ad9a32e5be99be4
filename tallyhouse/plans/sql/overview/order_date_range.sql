SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (year(last_order_date) - year(first_order_date))::INT AS order_range_in_years,
       date_diff('month', first_order_date, last_order_date)::INT AS order_range_in_months
FROM fact_sales
