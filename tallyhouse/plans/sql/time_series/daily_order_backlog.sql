WITH lines AS (
    SELECT * FROM silver_crm_sales_details
    WHERE sls_order_dt <= DATE '2025-01-01' AND (sls_ship_dt < sls_order_dt) IS NOT TRUE
), calendar AS (
    SELECT unnest(generate_series(min(sls_order_dt), DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS snapshot_date FROM lines
), open_days AS (
    SELECT sls_ord_num, sls_sales,
           unnest(range(sls_order_dt, least(sls_ship_dt, DATE '2025-01-02'), INTERVAL 1 DAY))::DATE AS day
    FROM lines
)
SELECT snapshot_date,
       (SELECT count(*) FROM lines WHERE sls_order_dt = snapshot_date) AS ordered_lines,
       (SELECT count(*) FROM lines WHERE sls_ship_dt = snapshot_date) AS shipped_lines,
       count(day) AS open_lines, count(DISTINCT sls_ord_num) AS open_orders,
       coalesce(sum(sls_sales), 0)::BIGINT AS open_sales
FROM calendar
LEFT JOIN open_days ON day = snapshot_date
GROUP BY snapshot_date
