SELECT * REPLACE (translate(cid, '-', '') AS cid) FROM erp_loc_a101
