WITH totals(table_name, rows_in, rows_out, filled) AS (
    SELECT 'crm_cust_info', (SELECT count(*) FROM crm_cust_info), count(*), sum(list_count([unpack(columns(*)::TEXT)]))
    FROM silver_crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), count(*), sum(list_count([unpack(columns(*)::TEXT)]))
    FROM silver_crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), count(*), sum(list_count([unpack(columns(*)::TEXT)]))
    FROM silver_crm_sales_details
    UNION ALL
    SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), count(*), sum(list_count([unpack(columns(*)::TEXT)]))
    FROM silver_erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), count(*), sum(list_count([unpack(columns(*)::TEXT)]))
    FROM silver_erp_loc_a101
    UNION ALL
    SELECT 'erp_px_cat_g1v2', count(*), count(*), sum(list_count([unpack(columns(*)::TEXT)]))
    FROM erp_px_cat_g1v2
), widths(table_name, width) AS (
    VALUES ('crm_cust_info', 7), ('crm_prd_info', 8), ('crm_sales_details', 9),
           ('erp_cust_az12', 3), ('erp_loc_a101', 2), ('erp_px_cat_g1v2', 4)
)
SELECT table_name, rows_in, rows_out, (rows_out * width - coalesce(filled, 0))::BIGINT AS null_values,
       if(rows_out > 0, TIMESTAMP '2025-01-01', NULL) AS dwh_create_date
FROM totals JOIN widths USING (table_name)
