SELECT * FROM (
    VALUES ('repeated_customer_id', (
               SELECT count(*) FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(*) > 1)
           )),
           ('repeated_product_number', (
               SELECT count(*) FROM (
                   SELECT 1 FROM dim_products GROUP BY upper(rtrim(product_number, ' ')) HAVING count(product_number) > 1
               )
           )),
           ('product_without_category', (SELECT count(*) - count(category) FROM dim_products)),
           ('sale_without_customer', (SELECT count(*) - count(customer_key) FROM fact_sales)),
           ('sale_without_product', (SELECT count(*) - count(product_key) FROM fact_sales)),
           ('multiplied_sales', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM crm_sales_details)),
           ('customer_without_sale', (SELECT count(*) FROM dim_customers ANTI JOIN fact_sales USING (customer_key))),
           ('product_without_sale', (SELECT count(*) FROM dim_products ANTI JOIN fact_sales USING (product_key)))
) checks(check_name, findings)
