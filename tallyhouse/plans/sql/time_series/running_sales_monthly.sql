SELECT order_date, total_sales,
       (SELECT sum(total_sales) FROM sales_by_month WHERE order_date <= this.order_date)::BIGINT AS running_total_sales
FROM sales_by_month this
ORDER BY 1
