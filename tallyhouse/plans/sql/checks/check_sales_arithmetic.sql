SELECT sls_sales, sls_quantity, sls_price
FROM silver_crm_sales_details
WHERE (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price) IS NOT TRUE
GROUP BY ALL
ORDER BY ALL NULLS FIRST
