WITH years AS (
    SELECT order_year, product_name, sum(sales_amount)::BIGINT AS current_sales FROM dated_sales GROUP BY ALL
)
SELECT *,
       (sum(current_sales) OVER product // nullif(count(current_sales) OVER product, 0))::BIGINT AS avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN diff_avg > 0 THEN 'Above Avg' WHEN diff_avg < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       lag(current_sales) OVER (product ORDER BY order_year) AS py_sales,
       current_sales - py_sales AS diff_py,
       CASE WHEN diff_py > 0 THEN 'Increase' WHEN diff_py < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM years
WINDOW product AS (PARTITION BY product_name)
ORDER BY product_name NULLS FIRST, order_year
