SELECT cst_marital_status FROM silver_crm_cust_info GROUP BY ALL ORDER BY ALL
