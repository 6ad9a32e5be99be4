WITH cells AS (
    SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(columns(*)) FROM dim_customers
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, count(*) AS row_count, count(columns(*)) FROM dim_products
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(columns(*)) FROM fact_sales
), layouts(table_name, layout) AS (
    VALUES ('dim_customers', ['customer_key bigint', 'customer_id bigint', 'customer_number string',
                'first_name string', 'last_name string', 'country string', 'marital_status string',
                'gender string', 'birthdate date', 'create_date date']),
           ('dim_products', ['product_key bigint', 'product_id bigint', 'product_number string',
                'product_name string', 'category_id string', 'category string', 'subcategory string',
                'maintenance string', 'cost int', 'product_line string', 'start_date date']),
           ('fact_sales', ['order_number string', 'product_key bigint', 'customer_key bigint', 'order_date date',
                'shipping_date date', 'due_date date', 'sales_amount bigint', 'quantity int', 'price bigint'])
), declared AS (
    SELECT table_name, split_part(unnest(layout), ' ', 1) AS column_name,
           generate_subscripts(layout, 1)::INT AS column_position, split_part(unnest(layout), ' ', 2) AS data_type
    FROM layouts
)
SELECT declared.*, row_count, row_count - filled AS null_count
FROM declared
JOIN (UNPIVOT cells ON columns(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
    USING (table_name, column_name)
