-- Each data line with the first rule it breaks. A layout has a letter per column:
-- (t)ext, (i)nt, (b)igint, (d)ate or time(s)tamp.
WITH layouts(feed, layout) AS (
    VALUES ('crm_cust_info', 'btttttd'), ('crm_prd_info', 'bttitss'), ('crm_sales_details', 'ttbiiiiii'),
           ('erp_cust_az12', 'tdt'), ('erp_loc_a101', 'tt'), ('erp_px_cat_g1v2', 'tttt')
), cells AS (
    SELECT *, unnest(fields) AS cell, unnest(string_split(layout, '')) AS kind
    FROM data_lines JOIN layouts USING (feed)
), verdicts AS (
    SELECT *, cell IS NOT NULL AND NOT CASE kind
        WHEN 't' THEN length(cell) <= 50
        WHEN 'i' THEN regexp_full_match(cell, '[-+]?\d+') AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'b' THEN regexp_full_match(cell, '[-+]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
        ELSE cell >= '0001' AND coalesce(
            cell = strftime(try_strptime(cell, '%Y-%m-%d'), '%Y-%m-%d')
            OR kind = 's' AND cell = strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'),
            false)
    END AS is_bad
    FROM cells
)
SELECT file_name, line_no, feed, raw_line, fields, CASE
    WHEN len(fields) <> length(layout) THEN 'field_count'
    WHEN bool_or(is_bad AND kind IN ('i', 'b')) THEN 'bad_number'
    WHEN bool_or(is_bad AND kind IN ('d', 's')) THEN 'bad_date'
    WHEN bool_or(is_bad) THEN 'too_long'
END AS reason
FROM verdicts
GROUP BY file_name, line_no, feed, raw_line, fields, layout
