SELECT * FROM (
    VALUES ('Total Sales', (FROM total_sales)),
           ('Total Quantity', (FROM total_quantity)),
           ('Average Sales', (FROM average_selling_price)),
           ('Total Orders', (FROM order_count)),
           ('Total Products', (FROM product_count)),
           ('Total Customers', (FROM customer_count)),
           ('Total customers who ordered', (FROM ordering_customer_count))
) metrics(measure_name, measure_value)
