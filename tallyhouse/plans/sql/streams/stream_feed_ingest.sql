WITH lines AS (
    SELECT file_name, reason, try_cast(fields[4] AS INT) AS sls_order_dt, try_cast(fields[7] AS INT) AS sls_sales,
           try_cast(fields[8] AS INT) AS sls_quantity, try_cast(fields[9] AS INT) AS sls_price
    FROM judged_lines
    WHERE feed = 'crm_sales_details'
), cleaned AS (
    SELECT file_name, reason,
    if(sls_order_dt >= 10000000, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
    coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL)) AS sls_sales
    FROM lines
)
SELECT file_name, count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND sls_order_dt IS NULL) AS undated_rows,
       (sum(sls_sales) FILTER (reason IS NULL))::BIGINT AS total_sales
FROM cleaned
GROUP BY file_name
