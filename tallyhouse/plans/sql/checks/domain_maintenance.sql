SELECT maintenance FROM silver_erp_px_cat_g1v2 GROUP BY ALL ORDER BY ALL
