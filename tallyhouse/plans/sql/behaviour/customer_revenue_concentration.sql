WITH buyers AS (
    SELECT customer_key, coalesce(total_revenue, 0) AS total_revenue FROM revenue_by_customer WHERE customer_key IS NOT NULL
)
SELECT *, row_number() OVER ranking AS rank_customers, (sum(total_revenue) OVER ranking)::BIGINT AS running_revenue,
       running_revenue / nullif(sum(total_revenue) OVER (), 0) AS running_share
FROM buyers
WINDOW ranking AS (ORDER BY total_revenue DESC, customer_key)
