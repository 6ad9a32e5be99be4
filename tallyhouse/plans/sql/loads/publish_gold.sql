WITH totals(relation_name, width, row_count, filled, total_sales) AS (
    SELECT 'dim_customers', 10, count(*), sum(list_count([unpack(columns(*)::TEXT)])), NULL FROM dim_customers
    UNION ALL
    SELECT 'dim_products', 11, count(*), sum(list_count([unpack(columns(*)::TEXT)])), NULL FROM dim_products
    UNION ALL
    SELECT 'fact_sales', 9, count(*), sum(list_count([unpack(columns(*)::TEXT)])), sum(sales_amount) FROM fact_sales
    UNION ALL
    SELECT 'report_customers', 15, count(*), sum(list_count([unpack(columns(*)::TEXT)])), sum(total_sales)
    FROM report_customers
    UNION ALL
    SELECT 'report_products', 20, count(*), sum(list_count([unpack(columns(*)::TEXT)])), sum(total_sales)
    FROM report_products
)
SELECT relation_name, row_count, (row_count * width - coalesce(filled, 0))::BIGINT AS null_values,
       total_sales::BIGINT AS total_sales
FROM totals
