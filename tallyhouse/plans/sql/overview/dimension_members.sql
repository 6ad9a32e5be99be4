SELECT 'country' AS dimension, NULL::TEXT AS parent, country AS member FROM dim_customers
UNION
SELECT 'category', NULL, category FROM dim_products
UNION
SELECT 'subcategory', category, subcategory FROM dim_products
