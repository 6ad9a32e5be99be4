SELECT country FROM dim_customers GROUP BY ALL
