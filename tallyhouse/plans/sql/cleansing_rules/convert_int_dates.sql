SELECT * REPLACE (
    if(sls_order_dt >= 10000000, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
    if(sls_ship_dt >= 10000000, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
    if(sls_due_dt >= 10000000, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt
)
FROM crm_sales_details
