SELECT * REPLACE (
    coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL)) AS sls_sales,
    if(sls_price > 0, sls_price, abs(sls_sales::BIGINT // nullif(sls_quantity, 0))) AS sls_price
)
FROM convert_int_dates
