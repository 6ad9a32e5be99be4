WITH below_gold AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS bronze_lines,
           coalesce(sum(sls_sales), 0)::BIGINT AS bronze_sales,
           count(*) FILTER (new_sales IS DISTINCT FROM sls_sales OR new_price IS DISTINCT FROM sls_price) AS repaired_lines,
           coalesce(sum(new_sales), 0)::BIGINT AS silver_sales
    FROM (
        SELECT *, coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL)) AS new_sales,
               if(sls_price > 0, sls_price, abs(sls_sales::BIGINT // nullif(sls_quantity, 0))) AS new_price
        FROM convert_int_dates
    )
    GROUP BY ALL
), gold AS (
    SELECT month_start, count(*) AS gold_lines, coalesce(sum(sales_amount), 0)::BIGINT AS gold_sales,
           coalesce(sum(sales_amount) FILTER (product_key + customer_key IS NULL), 0)::BIGINT AS unmatched_sales
    FROM wide_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (month_start) FROM below_gold JOIN gold ON order_month IS NOT DISTINCT FROM month_start
