SELECT * REPLACE (
    coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL)) AS sls_sales
)
FROM crm_sales_details
