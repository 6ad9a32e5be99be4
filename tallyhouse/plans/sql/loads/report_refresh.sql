-- From 2025-01-01 to 2026-07-15, one year boundary and 18 month boundaries pass.
SELECT 'report_customers' AS report_name, customer_key, NULL::BIGINT AS product_id, NULL::BIGINT AS price,
       later_age AS age,
       CASE WHEN later_age <= 19 THEN 'UNDER 20' WHEN later_age <= 29 THEN '20 - 29' WHEN later_age <= 39 THEN '30 - 39'
            WHEN later_age <= 49 THEN '40 - 49' ELSE '50 and above' END AS age_group,
       NULL::INT AS product_age, last_order_date, recency + 18 AS recency, total_sales
FROM (SELECT *, age + 1 AS later_age FROM report_customers)
UNION ALL
SELECT 'report_products', NULL, product_id, price, NULL, NULL, product_age + 18, last_order_date, recency + 18, total_sales
FROM report_products
