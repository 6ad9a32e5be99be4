SELECT * REPLACE (prd_key[7:] AS prd_key), translate(prd_key[:5], '-', '_') AS cat_id FROM crm_prd_info
