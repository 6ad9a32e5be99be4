SELECT order_date, total_sales, total_sales AS running_total_sales, (
    SELECT sum(total_sales) FROM sales_by_month WHERE order_year = this.order_year AND order_date <= this.order_date
)::BIGINT AS year_to_date_sales
FROM sales_by_month this
ORDER BY 1
