SELECT * EXCLUDE (last_name),
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST)::INT AS rank_customers
FROM revenue_by_customer
ORDER BY rank_customers
LIMIT 10
