WITH members(product_id, product_number, product_name, category_id, category, subcategory, maintenance,
             cost, product_line, start_date) AS (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM silver_crm_prd_info
    LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
    WHERE prd_end_dt IS NULL
)
SELECT row_number() OVER (
    ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
             category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST,
             cost, product_line
) AS product_key, *
FROM members
