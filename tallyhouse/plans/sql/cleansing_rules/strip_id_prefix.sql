SELECT * REPLACE (regexp_replace(cid, '^nas', '', 'i') AS cid) FROM erp_cust_az12
