WITH shares AS (
    SELECT category, total_revenue AS total_sales, (sum(total_revenue) OVER ())::BIGINT AS overall_sales,
           (total_sales::HUGEINT * 100000 // nullif(overall_sales, 0) + 5) // 10 AS basis_points
    FROM revenue_by_category
)
SELECT category, total_sales, overall_sales,
       concat(regexp_replace((basis_points::INT * 0.01)::TEXT, '\.?0+$', ''), '%') AS percentage_of_total
FROM shares
ORDER BY 2 NULLS FIRST, 1 NULLS FIRST
