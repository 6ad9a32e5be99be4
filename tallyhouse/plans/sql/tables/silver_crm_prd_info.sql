SELECT
    prd_id, translate(prd_key[:5], '-', '_') AS cat_id, prd_key[7:] AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'na')
        AS prd_line,
    prd_start_dt::DATE AS prd_start_dt, prd_end_dt
FROM derive_validity
