WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, *
    FROM silver_crm_sales_details
    WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
), costed AS (
    SELECT DISTINCT ON (line) *
    FROM lines
    LEFT JOIN silver_crm_prd_info ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
        AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
    ORDER BY line, prd_start_dt DESC, prd_cost DESC, cat_id
)
SELECT year(sls_order_dt)::INT AS order_year, cat_id, count(*) AS order_lines, sum(sls_sales)::BIGINT AS total_sales,
       sum(abs(sls_quantity::BIGINT) * prd_cost)::BIGINT AS total_cost, total_sales - total_cost AS margin
FROM costed
GROUP BY 1, 2
