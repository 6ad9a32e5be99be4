SELECT 'silver' AS layer, 1 AS attempt, table_name,
       list_position(
           ['crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'],
           table_name
       ) AS load_order,
       'loaded' AS status, sum(rows_out)::BIGINT AS row_count, NULL::TEXT AS error
FROM load_silver
GROUP BY ROLLUP (table_name)
