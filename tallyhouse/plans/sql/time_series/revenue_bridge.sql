WITH yearly AS (
    SELECT product_key, category, order_year, sum(sales_amount) AS sales, sum(abs(quantity::BIGINT)) AS units
    FROM dated_sales
    WHERE sales_amount IS NOT NULL AND quantity != 0
    GROUP BY ALL
), paired AS (
    SELECT coalesce(this.order_year, prior.order_year + 1) AS order_year,
           coalesce(this.category, prior.category) AS category,
           this.sales, prior.sales AS before, this.units * prior.sales // prior.units AS at_old_price
    FROM yearly this
    FULL JOIN yearly prior
        ON this.product_key IS NOT DISTINCT FROM prior.product_key AND this.order_year = prior.order_year + 1
)
SELECT order_year, category,
       coalesce(sum(before), 0)::BIGINT AS previous_sales,
       coalesce(sum(sales) FILTER (before IS NULL), 0)::BIGINT AS new_sales,
       coalesce(sum(before) FILTER (sales IS NULL), 0)::BIGINT AS lost_sales,
       coalesce(sum(at_old_price - before), 0)::BIGINT AS volume_effect,
       coalesce(sum(sales - at_old_price), 0)::BIGINT AS price_effect,
       coalesce(sum(sales), 0)::BIGINT AS current_sales
FROM paired
WHERE order_year > (SELECT min(order_year) FROM yearly) AND order_year <= (SELECT max(order_year) FROM yearly)
GROUP BY ALL
