SELECT prd_id, prd_key, prd_cost FROM silver_crm_prd_info WHERE coalesce(prd_cost, -1) < 0
