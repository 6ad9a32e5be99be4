SELECT 'rows' AS section, layer || '.' || table_name AS name, row_count AS value FROM table_inventory
UNION ALL
SELECT 'check', check_name, findings FROM quality_checks_silver
UNION ALL
SELECT 'metric', measure_name, measure_value FROM key_metrics
