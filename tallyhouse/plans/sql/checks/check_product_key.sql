SELECT key_value AS prd_id, row_count FROM check_primary_keys WHERE layer = 'silver' AND table_name = 'crm_prd_info'
