"""Explicit schemas for the warehouse tables. No schema is inferred; all columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)

MAX_TEXT_LENGTH = 50
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_commented_schema(**columns: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, True, {"comment": comment})
            for name, (data_type, comment) in columns.items()
        ]
    )


def _with_load_timestamp_field(*schemas: StructType) -> StructType:
    fields = [field for schema in schemas for field in schema]
    return StructType([*fields, StructField(LOAD_TIMESTAMP_COLUMN, TIMESTAMP)])


# Bronze tables in load order, with columns in CSV field order.
BRONZE = {
    "crm_cust_info": _build_schema(
        cst_id=INTEGER,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    "crm_prd_info": _build_schema(
        prd_id=INTEGER,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INTEGER,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    "crm_sales_details": _build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=INTEGER,
        sls_order_dt=INTEGER,
        sls_ship_dt=INTEGER,
        sls_due_dt=INTEGER,
        sls_sales=INTEGER,
        sls_quantity=INTEGER,
        sls_price=INTEGER,
    ),
    "erp_loc_a101": _build_schema(cid=TEXT, cntry=TEXT),
    "erp_cust_az12": _build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    "erp_px_cat_g1v2": _build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

_CLEAN_SALES = _build_schema(
    sls_ord_num=TEXT,
    sls_prd_key=TEXT,
    sls_cust_id=INTEGER,
    sls_order_dt=DATE,
    sls_ship_dt=DATE,
    sls_due_dt=DATE,
    sls_sales=INTEGER,
    sls_quantity=INTEGER,
    sls_price=INTEGER,
)
_CLEAN_PRODUCTS = _build_schema(
    prd_id=INTEGER,
    cat_id=TEXT,
    prd_key=TEXT,
    prd_nm=TEXT,
    prd_cost=INTEGER,
    prd_line=TEXT,
    prd_start_dt=DATE,
    prd_end_dt=DATE,
)

# Silver tables in load order.
SILVER = {
    "crm_cust_info": _with_load_timestamp_field(BRONZE["crm_cust_info"]),
    "erp_px_cat_g1v2": _with_load_timestamp_field(BRONZE["erp_px_cat_g1v2"]),
    "crm_sales_details": _with_load_timestamp_field(_CLEAN_SALES),
    "erp_cust_az12": _with_load_timestamp_field(BRONZE["erp_cust_az12"]),
    "erp_loc_a101": _with_load_timestamp_field(BRONZE["erp_loc_a101"]),
    "crm_prd_info": _with_load_timestamp_field(_CLEAN_PRODUCTS),
}

GOLD = {
    "dim_customers": _build_commented_schema(
        customer_key=(INTEGER, "Row number from 1, given anew at each publication"),
        customer_id=(INTEGER, "CRM id, which order lines quote"),
        customer_number=(TEXT, "Number under which the ERP knows the customer"),
        first_name=(TEXT, "From the latest CRM record"),
        last_name=(TEXT, "From the latest CRM record"),
        country=(TEXT, "Null without an ERP location, n/a if that has no country"),
        marital_status=(TEXT, "Single, Married or null"),
        gender=(TEXT, "Female, Male or n/a; the CRM outranks the ERP"),
        birthdate=(DATE, "From the ERP; never in the future"),
        create_date=(DATE, "Date of the latest CRM record"),
    ),
    "dim_products": _build_commented_schema(
        product_key=(INTEGER, "Row number from 1, given anew at each publication"),
        product_id=(INTEGER, "CRM id of the current version"),
        product_number=(TEXT, "Number that order lines quote"),
        product_name=(TEXT, "Not unique: products may share a name"),
        category_id=(TEXT, "Category code as the ERP spells it"),
        category=(TEXT, "Upper case; null if the ERP lacks the code"),
        subcategory=(TEXT, "Upper case; null if the ERP lacks the code"),
        maintenance=(TEXT, "YES if goods of this category need servicing"),
        cost=(INTEGER, "Unit cost, 0 if unknown"),
        product_line=(TEXT, "Name of the line, or n/a"),
        start_date=(DATE, "First day of the current version"),
    ),
    "fact_sales": _build_commented_schema(
        order_number=(TEXT, "Shared by the lines of one order"),
        product_key=(INTEGER, "Row of dim_products; null for an unknown product"),
        customer_key=(INTEGER, "Row of dim_customers; null for an unknown customer"),
        order_date=(DATE, "Null if the source gave no plausible day"),
        shipping_date=(DATE, "Null if the source gave no real day"),
        due_date=(DATE, "Null if the source gave no real day"),
        sales_amount=(INTEGER, "Line amount after repair, in whole currency units"),
        quantity=(INTEGER, "Units; negative for returns"),
        price=(INTEGER, "Unit price after repair"),
    ),
    "report_customers": _build_commented_schema(
        customer_key=(
            INTEGER,
            "Row of dim_customers; null gathers all unknown customers",
        ),
        customer_number=(TEXT, "As in dim_customers"),
        customer_name=(TEXT, "First name, a space, last name"),
        age=(INTEGER, "Reporting year minus birth year"),
        age_group=(TEXT, "Ten-year band of the age"),
        customer_segment=(TEXT, "VIP, Regular or New"),
        last_order_date=(DATE, "Latest order date"),
        recency=(
            INTEGER,
            "Calendar months from the latest order to the reporting date",
        ),
        total_orders=(INTEGER, "Different order numbers"),
        total_sales=(INTEGER, "Amount of all dated lines"),
        total_quantity=(INTEGER, "Units on all dated lines"),
        total_products=(INTEGER, "Different known products"),
        lifespan=(INTEGER, "Calendar months from the first to the latest order"),
        avg_order_value=(AMOUNT, "Sales per order"),
        avg_monthly_spend=(AMOUNT, "Sales per month of lifespan"),
    ),
    "report_products": _build_commented_schema(
        product_key=(INTEGER, "Row of dim_products"),
        product_name=(TEXT, "As in dim_products"),
        category=(TEXT, "As in dim_products"),
        subcategory=(TEXT, "As in dim_products"),
        product_segment=(TEXT, "Performance tier by sales"),
        last_sale_date=(DATE, "Latest order date"),
        recency=(INTEGER, "Calendar months from the latest sale to the reporting date"),
        total_orders=(INTEGER, "Different order numbers"),
        total_sales=(INTEGER, "Amount of all dated lines"),
        total_quantity=(INTEGER, "Units on all dated lines"),
        total_customers=(INTEGER, "Different known customers"),
        lifespan=(INTEGER, "Calendar months from the first to the latest sale"),
        avg_order_revenue=(AMOUNT, "Sales per order"),
        avg_monthly_orders=(AMOUNT, "Orders per month of lifespan"),
        avg_monthly_sales=(AMOUNT, "Sales per month of lifespan"),
    ),
}

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

# An upload has one row per CSV line; line 1 of each file is the header.
UPLOAD_LINES = _build_schema(
    file_name=TEXT, line_no=INTEGER, extract_name=TEXT, line_text=TEXT
)
_QUARANTINE = StructType([*UPLOAD_LINES, StructField("reason", TEXT)])

# Tracks which records have been ingested into a bronze table.
RECEIPT = _build_schema(file_name=TEXT, line_no=INTEGER, fingerprint=INTEGER)

# Tables that a streaming sink appends to directly.
APPEND_ONLY_TABLES = {"audit.live_quarantine": _QUARANTINE}

# Schemas of all supported warehouse tables, keyed by qualified name.
TABLES = {
    **{
        f"{layer}.{name}": tables[name]
        for layer, tables in LAYERS.items()
        for name in tables
    },
    "audit.quarantine": _QUARANTINE,
    **{
        f"audit.received_{table}": RECEIPT
        for table in BRONZE
        if table.startswith("crm_")
    },
    "audit.added_sales_details": _with_load_timestamp_field(
        _build_schema(file_name=TEXT, line_no=INTEGER), _CLEAN_SALES
    ),
    **APPEND_ONLY_TABLES,
    "gold.live_fact_sales": GOLD["fact_sales"],
    "gold.live_trend_monthly": _build_schema(
        order_month=DATE,
        total_sales=INTEGER,
        total_customers=INTEGER,
        total_quantity=INTEGER,
        dwh_batch_id=INTEGER,
    ),
}

DESCRIPTIONS = {
    "gold.dim_customers": "Who buys: each CRM customer with what the ERP knows about them",
    "gold.dim_products": "What is on sale: the open version of each product, with its category",
    "gold.fact_sales": "What was sold: cleaned order lines with the keys of both dimensions",
    "gold.report_customers": "Profile, segment and buying figures per customer",
    "gold.report_products": "Tier and selling figures per product",
}


def get_extract_name(table: str) -> str:
    """Return a bronze table's CSV extract name by stripping the source system prefix."""
    return table.partition("_")[2]
