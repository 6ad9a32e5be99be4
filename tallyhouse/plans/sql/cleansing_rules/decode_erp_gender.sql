SELECT * REPLACE (
    coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a') AS gen
)
FROM erp_cust_az12
