SELECT * FROM silver_erp_px_cat_g1v2
WHERE regexp_matches(cat, '^ +[^ ]') OR regexp_matches(subcat, '^ +[^ ]') OR regexp_matches(maintenance, '^ +[^ ]')
