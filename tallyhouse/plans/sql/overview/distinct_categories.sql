SELECT category FROM dim_products GROUP BY ALL
