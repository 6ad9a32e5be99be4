SELECT * REPLACE (
    if(sls_price > 0, sls_price, abs(sls_sales::BIGINT // nullif(sls_quantity, 0))) AS sls_price
)
FROM crm_sales_details
