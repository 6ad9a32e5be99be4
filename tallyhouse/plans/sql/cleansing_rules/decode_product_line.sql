SELECT * REPLACE (
    coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'na')
        AS prd_line
)
FROM crm_prd_info
