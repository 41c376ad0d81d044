"""The customer and product dimensions.

The sources have no key constraints. Duplicate ERP customers or categories fan out to one row per
match in both the dimension and the fact. These duplicates are kept for the gold checks to report.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tallyhouse import schemas
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.numbering import with_row_numbers
from tallyhouse.operators.sizing import shuffled
from tallyhouse.plans.silver import UNKNOWN, SilverLayer
from tallyhouse.runtime import union_all


def customer_rows(silver: SilverLayer) -> DataFrame:
    """Enrich CRM customers with ERP country and birthdate, using ERP gender as a fallback."""
    enriched_df = lookup(
        silver("crm_cust_info"),
        "cst_key",
        silver("erp_cust_az12").selectExpr("cid AS cst_key", "bdate", "gen"),
        silver("erp_loc_a101").selectExpr("cid AS cst_key", "cntry"),
        typical_rows=silver.customer_records(),
    )
    gender = coalesce("cst_gndr", "gen", lit(UNKNOWN))
    return enriched_df.withColumn("gender", gender).withColumnsRenamed(
        {
            "cst_id": "customer_id",
            "cst_key": "customer_number",
            "cst_firstname": "first_name",
            "cst_lastname": "last_name",
            "cntry": "country",
            "cst_marital_status": "marital_status",
            "bdate": "birthdate",
            "cst_create_date": "create_date",
        }
    )


def repeated_customers(silver: SilverLayer) -> DataFrame:
    """Return each `customer_id` duplicated in `customer_rows`, with its row count as `copies`.

    Only duplicate ERP customer numbers cause fan-out, so the ERP tables are counted, not joined.
    """
    erp_keys_df = union_all(
        silver(table).selectExpr("cid AS cst_key", f"true AS {table}")
        for table in ("erp_cust_az12", "erp_loc_a101")
    )
    fanout_expr = (
        "greatest(count(erp_cust_az12), 1) * greatest(count(erp_loc_a101), 1) AS copies"
    )
    counts_df = erp_keys_df.groupBy("cst_key").agg(expr(fanout_expr))
    duplicates_df = silver("crm_cust_info").join(
        shuffled(counts_df.filter("copies > 1")), "cst_key"
    )
    return duplicates_df.selectExpr("cst_id AS customer_id", "copies")


def product_rows(silver: SilverLayer) -> DataFrame:
    """Enrich current product versions (those with no end date) with their ERP category."""
    products_df = silver.open_versions().withColumnsRenamed(
        {
            "prd_id": "product_id",
            "cat_id": "category_id",
            "prd_key": "product_number",
            "prd_nm": "product_name",
            "prd_cost": "cost",
            "prd_line": "product_line",
            "prd_start_dt": "start_date",
        }
    )
    categories_df = silver("erp_px_cat_g1v2").selectExpr(
        "id AS category_id", "cat AS category", "subcat AS subcategory", "maintenance"
    )
    return lookup(products_df, "category_id", categories_df)


def repeated_products(silver: SilverLayer) -> DataFrame:
    """Return each `product_number` duplicated in `product_rows`, with its row count as `copies`."""
    counts_df = (
        product_rows(silver).groupBy("product_number").agg(expr("count(*) AS copies"))
    )
    return counts_df.filter("copies > 1")


@dataclass(frozen=True)
class DimensionSpec:
    """Defines how a dimension is built from silver and joined to order lines.

    `key_order` must break all ties between rows that are not exact duplicates.
    """

    table: str
    key: str
    business_key: str
    key_order: tuple[str, ...]
    rows: Callable[[SilverLayer], DataFrame]
    repeated: Callable[[SilverLayer], DataFrame]

    @property
    def columns(self) -> list[str]:
        """All columns of the published dimension, starting with the surrogate key."""
        return schemas.GOLD[self.table].names

    def among(self, columns: Collection[str]) -> list[str]:
        """Return the subset of `columns` in this dimension."""
        return [name for name in self.columns if name in columns]

    def attributes_among(self, columns: Collection[str]) -> list[str]:
        """Return the subset of `columns` in this dimension, excluding its surrogate key."""
        return [name for name in self.among(columns) if name != self.key]

    def build(self, silver: SilverLayer) -> DataFrame:
        """Build the dimension with all published columns."""
        return self.numbered(self.rows(silver), self.columns)

    def numbered(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Assign deterministic surrogate keys from 1 to n to the dimension rows.

        Attributes not in `columns` may be pruned. This does not change the keys, because trailing
        sort columns only break ties between rows that are identical after pruning.
        """
        required_cols = {self.business_key, *columns}
        sort_cols = list(self.key_order)
        while sort_cols[-1] not in required_cols:
            sort_cols.pop()
        selected_cols = self.attributes_among({*required_cols, *sort_cols})
        return with_row_numbers(df.selectExpr(*selected_cols), self.key, sort_cols)


CUSTOMERS = DimensionSpec(
    table="dim_customers",
    key="customer_key",
    business_key="customer_id",
    key_order=("customer_id", "country", "gender", "birthdate"),
    rows=customer_rows,
    repeated=repeated_customers,
)
PRODUCTS = DimensionSpec(
    table="dim_products",
    key="product_key",
    business_key="product_number",
    key_order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
    rows=product_rows,
    repeated=repeated_products,
)

# Listed in join order. The customer join is more likely to need a shuffle, and running it last
# leaves the fact partitioned by customer for downstream steps.
DIMENSIONS = (PRODUCTS, CUSTOMERS)
SURROGATE_KEYS = (PRODUCTS.key, CUSTOMERS.key)
