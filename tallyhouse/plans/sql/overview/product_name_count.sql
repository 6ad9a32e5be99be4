SELECT count(DISTINCT product_name) AS product_names FROM dim_products
