SELECT regexp_replace(cid, '^nas', '', 'i') AS cid, if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate, gen
FROM decode_erp_gender
