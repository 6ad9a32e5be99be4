SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, cst_id AS key_value FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id FROM silver_crm_prd_info
)
GROUP BY ALL
HAVING count(key_value) <> 1
