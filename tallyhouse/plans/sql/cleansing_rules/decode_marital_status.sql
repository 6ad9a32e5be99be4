SELECT * REPLACE (
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'n/a') AS cst_marital_status
)
FROM crm_cust_info
