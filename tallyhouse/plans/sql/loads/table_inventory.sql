SELECT layer, table_name, 'table' AS kind, column_count, row_count
FROM (
    VALUES ('bronze', 'crm_cust_info', 7, (SELECT count(*) FROM crm_cust_info)),
           ('bronze', 'crm_prd_info', 7, (SELECT count(*) FROM crm_prd_info)),
           ('bronze', 'crm_sales_details', 9, (SELECT count(*) FROM crm_sales_details)),
           ('bronze', 'erp_cust_az12', 3, (SELECT count(*) FROM erp_cust_az12)),
           ('bronze', 'erp_loc_a101', 2, (SELECT count(*) FROM erp_loc_a101)),
           ('bronze', 'erp_px_cat_g1v2', 4, (SELECT count(*) FROM erp_px_cat_g1v2)),
           ('silver', 'crm_cust_info', 8, (SELECT count(*) FROM silver_crm_cust_info)),
           ('silver', 'crm_prd_info', 9, (SELECT count(*) FROM silver_crm_prd_info)),
           ('silver', 'crm_sales_details', 10, (SELECT count(*) FROM silver_crm_sales_details)),
           ('silver', 'erp_cust_az12', 4, (SELECT count(*) FROM silver_erp_cust_az12)),
           ('silver', 'erp_loc_a101', 3, (SELECT count(*) FROM silver_erp_loc_a101)),
           ('silver', 'erp_px_cat_g1v2', 5, (SELECT count(*) FROM erp_px_cat_g1v2)),
           ('gold', 'dim_customers', 10, (SELECT count(*) FROM dim_customers)),
           ('gold', 'dim_products', 11, (SELECT count(*) FROM dim_products)),
           ('gold', 'fact_sales', 9, (SELECT count(*) FROM fact_sales)),
           ('gold', 'report_customers', 15, (SELECT count(*) FROM report_customers)),
           ('gold', 'report_products', 20, (SELECT count(*) FROM report_products))
) relations(layer, table_name, column_count, row_count)
