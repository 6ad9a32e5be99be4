"""Explicit schemas for the bronze, silver and gold layers. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

LOAD_TIME_COL = "dwh_create_date"
MAX_TEXT_LENGTH = 50


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The six feeds in load order. CSV fields map to these columns by position.
BRONZE = {
    CUSTOMERS: build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Schemas after cleansing; only products and sales differ from bronze.
CLEANED = {
    **BRONZE,
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
}

SILVER = {
    name: build_schema(schema, **{LOAD_TIME_COL: TIMESTAMP})
    for name, schema in CLEANED.items()
}

GOLD = {
    "dim_customers": build_schema(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    "dim_products": build_schema(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    "fact_sales": build_schema(
        order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales_amount=BIGINT,
        quantity=INT,
        price=BIGINT,
    ),
    "report_customers": build_schema(
        customer_key=BIGINT,
        customer_number=TEXT,
        customer_name=TEXT,
        age=INT,
        age_group=TEXT,
        customer_segment=TEXT,
        last_order_date=DATE,
        recency=INT,
        total_orders=BIGINT,
        total_sales=BIGINT,
        total_quantity=BIGINT,
        total_products=BIGINT,
        lifespan=INT,
        avg_order_value=BIGINT,
        avg_monthly_spend=BIGINT,
    ),
    "report_products": build_schema(
        product_id=BIGINT,
        product_name=TEXT,
        cost=INT,
        price=BIGINT,
        product_line=TEXT,
        subcategory=TEXT,
        start_date=DATE,
        product_age=INT,
        maintenance=TEXT,
        total_customers=BIGINT,
        total_orders=BIGINT,
        total_quantity_sold=BIGINT,
        total_sales=BIGINT,
        product_performance=TEXT,
        avg_order_revenue=BIGINT,
        first_order_date=DATE,
        last_order_date=DATE,
        lifespan=INT,
        average_monthly_revenue=BIGINT,
        recency=INT,
    ),
}

# Raw CSV text, one row per line, and the lines quarantined by validation.
FEED_LINES = build_schema(file_name=TEXT, line_no=BIGINT, feed=TEXT, raw_line=TEXT)
QUARANTINE = build_schema(
    file_name=TEXT, line_no=BIGINT, feed=TEXT, reason=TEXT, raw_line=TEXT
)

GATED_SALES = build_schema(CLEANED[SALES], reasons=TEXT)

QUALITY = {
    "findings": build_schema(check_name=TEXT, offending_row=TEXT),
    "value_domains": build_schema(
        table_name=TEXT, column_name=TEXT, value=TEXT, row_count=BIGINT
    ),
}

AUDIT = build_schema(
    layer=TEXT,
    attempt=INT,
    started_at=TIMESTAMP,
    table_name=TEXT,
    load_order=INT,
    status=TEXT,
    row_count=BIGINT,
    seconds=DOUBLE,
    error=TEXT,
)
