SELECT * FROM silver_crm_sales_details WHERE NOT (sls_order_dt <= sls_ship_dt AND sls_order_dt <= sls_due_dt)
