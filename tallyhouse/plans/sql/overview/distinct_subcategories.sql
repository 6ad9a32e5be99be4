SELECT category, subcategory FROM dim_products GROUP BY ALL
