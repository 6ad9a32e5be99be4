WITH members(customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status, cst_gndr, bdate, cst_create_date
    FROM silver_crm_cust_info
    LEFT JOIN silver_erp_cust_az12 person ON upper(rtrim(person.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN silver_erp_loc_a101 place ON upper(rtrim(place.cid, ' ')) = upper(rtrim(cst_key, ' '))
)
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, birthdate NULLS FIRST) AS customer_key, *
FROM members
