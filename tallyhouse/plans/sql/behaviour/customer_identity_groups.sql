WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number FROM crm_cust_info WHERE cst_id IS NOT NULL
), reach(cst_id, reached) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT reach.cst_id, there.cst_id
    FROM reach JOIN numbers here ON here.cst_id = reached JOIN numbers there ON there.number = here.number
)
SELECT cst_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY ALL
