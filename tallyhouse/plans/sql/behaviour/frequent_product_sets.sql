WITH RECURSIVE entries AS (
    SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), holders(sls_ord_num, members) AS (
    SELECT sls_ord_num, [product] FROM entries
    UNION ALL
    SELECT sls_ord_num, list_append(members, product)
    FROM holders JOIN entries USING (sls_ord_num)
    WHERE product > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product) >= 10
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, count(*) AS total_orders
FROM holders
WHERE len(members) > 1
GROUP BY members
