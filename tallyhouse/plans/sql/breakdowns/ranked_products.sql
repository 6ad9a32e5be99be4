SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)::INT AS rank_products
FROM top_products
ORDER BY rank_products
