WITH feeds(feed, text_fields) AS (
    VALUES ('crm_cust_info', [2, 3, 4, 5, 6]), ('crm_prd_info', [2, 3, 5]), ('crm_sales_details', [1, 2]),
           ('erp_cust_az12', [1, 3]), ('erp_loc_a101', [1, 2]), ('erp_px_cat_g1v2', [1, 2, 3, 4])
)
SELECT feed AS table_name,
       count(line_no) - count(reason) AS loaded_rows,
       count(reason) AS rejected_rows,
       coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT AS null_values,
       coalesce(sum(length(array_to_string(list_select(fields, text_fields), ''))) FILTER (reason IS NULL), 0)::BIGINT
           AS text_length
FROM feeds LEFT JOIN judged_lines USING (feed)
GROUP BY feed
