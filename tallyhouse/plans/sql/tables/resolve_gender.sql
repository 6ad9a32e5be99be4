SELECT cst_id AS customer_id, cst_gndr AS crm_gender, gen AS erp_gender,
       if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS gender,
       list_has_all([cst_gndr, gen], ['Female', 'Male']) AS conflict
FROM silver_crm_cust_info
LEFT JOIN silver_erp_cust_az12 ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
