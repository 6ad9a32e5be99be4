SELECT count(order_number) AS order_lines FROM fact_sales
