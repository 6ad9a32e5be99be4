SELECT country, order_year,
       row_number() OVER (
           PARTITION BY country, order_year ORDER BY sum(sales_amount) DESC NULLS LAST, product_name NULLS FIRST
       )::INT AS rank_products,
       product_name, sum(sales_amount)::BIGINT AS total_revenue
FROM dated_sales
GROUP BY country, order_year, product_name
QUALIFY rank_products <= 5
