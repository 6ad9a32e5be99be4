SELECT cntry FROM silver_erp_loc_a101 GROUP BY ALL ORDER BY ALL
