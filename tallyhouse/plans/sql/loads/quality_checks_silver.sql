SELECT check_name, findings, findings = 0 AS passed
FROM (
    VALUES ('customer_key', (SELECT count(*) FROM check_customer_key)),
           ('customer_spaces', (SELECT count(*) FROM check_customer_spaces)),
           ('product_key', (SELECT count(*) FROM check_product_key)),
           ('product_spaces', (SELECT count(*) FROM check_product_spaces)),
           ('product_cost', (SELECT count(*) FROM check_product_cost)),
           ('product_date_order', (SELECT count(*) FROM check_product_date_order)),
           ('raw_due_date', (SELECT count(*) FROM check_raw_due_date)),
           ('sales_date_order', (SELECT count(*) FROM check_sales_date_order)),
           ('sales_arithmetic', (SELECT count(*) FROM check_sales_arithmetic)),
           ('birthdate_range', (SELECT count(*) FROM check_birthdate_range)),
           ('category_spaces', (SELECT count(*) FROM check_category_spaces))
) checks(check_name, findings)
