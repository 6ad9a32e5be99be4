-- Each cell is a column's name, its raw value and its cleaned value.
WITH cells(table_name, cell) AS (
    SELECT 'crm_cust_info', unnest([
        ('cst_firstname', cst_firstname, trim(cst_firstname, ' ')),
        ('cst_lastname', cst_lastname, trim(cst_lastname, ' ')),
        ('cst_marital_status', cst_marital_status,
         coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'n/a')),
        ('cst_gndr', cst_gndr, coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a'))
    ]) FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', unnest([
        ('prd_cost', prd_cost::TEXT, coalesce(prd_cost, 0)::TEXT),
        ('prd_line', prd_line,
         coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'na'))
    ]) FROM crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', unnest([
        ('sls_order_dt', sls_order_dt::TEXT, strftime(if(sls_order_dt >= 10000000, try_strptime(sls_order_dt::TEXT, '%Y%m%d'), NULL), '%Y%m%d')),
        ('sls_ship_dt', sls_ship_dt::TEXT, strftime(if(sls_ship_dt >= 10000000, try_strptime(sls_ship_dt::TEXT, '%Y%m%d'), NULL), '%Y%m%d')),
        ('sls_due_dt', sls_due_dt::TEXT, strftime(if(sls_due_dt >= 10000000, try_strptime(sls_due_dt::TEXT, '%Y%m%d'), NULL), '%Y%m%d')),
        ('sls_sales', sls_sales::TEXT, coalesce(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL))::TEXT),
        ('sls_price', sls_price::TEXT, if(sls_price > 0, sls_price, abs(sls_sales::BIGINT // nullif(sls_quantity, 0)))::TEXT)
    ]) FROM crm_sales_details
    UNION ALL
    SELECT 'erp_cust_az12', unnest([
        ('cid', cid, regexp_replace(cid, '^nas', '', 'i')),
        ('bdate', bdate::TEXT, if(bdate <= DATE '2025-01-01', bdate::TEXT, NULL)),
        ('gen', gen,
         coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a'))
    ]) FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101', unnest([
        ('cid', cid, translate(cid, '-', '')),
        ('cntry', cntry, coalesce(
            MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(cntry, ' '))],
            nullif(trim(cntry, ' '), ''), 'n/a'))
    ]) FROM erp_loc_a101
), corrected(table_name, column_name) AS (
    SELECT 'crm_cust_info', unnest(['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr'])
    UNION ALL SELECT 'crm_prd_info', unnest(['prd_cost', 'prd_line'])
    UNION ALL SELECT 'crm_sales_details', unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price'])
    UNION ALL SELECT 'erp_cust_az12', unnest(['cid', 'bdate', 'gen'])
    UNION ALL SELECT 'erp_loc_a101', unnest(['cid', 'cntry'])
)
SELECT corrected.*, count(cell[1]) AS row_count,
       count(cell[3]) FILTER (cell[2] IS NULL) AS filled, count(cell[2]) FILTER (cell[3] IS NULL) AS blanked,
       count(*) FILTER (cell[2] <> cell[3]) AS altered
FROM corrected LEFT JOIN cells ON cells.table_name = corrected.table_name AND cell[1] = column_name
GROUP BY ALL
