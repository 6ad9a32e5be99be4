WITH cleaned AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           if(sls_order_dt >= 10000000, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
           if(sls_ship_dt >= 10000000, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
           if(sls_due_dt >= 10000000, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
           coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL)) AS sls_sales,
           sls_quantity,
           if(sls_price > 0, sls_price, abs(raw.sls_sales::BIGINT // nullif(sls_quantity, 0))) AS sls_price,
           raw.sls_due_dt AS raw_due
    FROM crm_sales_details raw
), judged AS (
    SELECT * EXCLUDE (raw_due), concat_ws(',',
        CASE WHEN raw_due NOT BETWEEN 19000101 AND 20500101 THEN 'raw_due_date' END,
        CASE WHEN sls_order_dt > least(sls_ship_dt, sls_due_dt) THEN 'sales_date_order' END,
        CASE WHEN (sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price) IS NOT TRUE
             THEN 'sales_arithmetic' END,
        CASE WHEN NOT EXISTS (FROM silver_crm_cust_info WHERE cst_id = sls_cust_id) THEN 'sale_without_customer' END,
        CASE WHEN NOT EXISTS (
            FROM silver_crm_prd_info
            WHERE prd_end_dt IS NULL AND upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
        ) THEN 'sale_without_product' END) AS broken
    FROM cleaned
)
SELECT * EXCLUDE (broken), if(broken = '', 'accepted', 'quarantined') AS status, nullif(broken, '') AS reasons
FROM judged
