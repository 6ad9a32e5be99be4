SELECT *, count(*) AS row_count, regexp_matches(value, '^ +[^ ]') AS has_leading
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM silver_crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_crm_prd_info
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
)
WHERE starts_with(value, ' ') OR ends_with(value, ' ')
GROUP BY ALL
