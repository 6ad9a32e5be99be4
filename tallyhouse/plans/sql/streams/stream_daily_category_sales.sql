SELECT sls_order_dt AS order_date, category, count(*) AS order_lines,
       sum(sls_sales)::BIGINT AS total_sales, sum(sls_quantity)::BIGINT AS total_quantity
FROM silver_crm_sales_details
LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
