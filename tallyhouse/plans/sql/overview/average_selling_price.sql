SELECT (sum(sales_amount) // nullif(count(sales_amount), 0))::BIGINT AS average_selling_price FROM fact_sales
