SELECT translate(cid, '-', '') AS cid, cntry FROM normalise_country
