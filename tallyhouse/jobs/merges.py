"""Incrementally merge small batches of CRM records into the warehouse between full loads.

Raw records are appended to bronze so that the next silver load retains them. In silver, order lines
are appended, while for customers and products only the affected hash buckets are rewritten. The
first merge after a full load partitions the table into these buckets.

Merges are idempotent: an audit receipt for each record is published together with both layers.
Receipts are invalidated when their bronze table is replaced, since that also removes the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, lit, pmod, struct, to_json, xxhash64

from tallyhouse import schemas
from tallyhouse.operators.lookup import among, anti_join
from tallyhouse.plans.silver import (
    clean_customers,
    clean_products,
    clean_sales,
    get_latest_customer_records,
    split_product_key,
    with_load_timestamp,
)
from tallyhouse.runtime import Materializer, materialize, union_all
from tallyhouse.sources import upload
from tallyhouse.sources.store import StagedLoad
from tallyhouse.sources.warehouse import Warehouse

CUSTOMERS = "silver.crm_cust_info"
PRODUCT_VERSIONS = "silver.crm_prd_info"
SALES = "silver.crm_sales_details"
ADDED_SALES = "audit.added_sales_details"

BUCKETS_CONFIG_KEY = "spark.tallyhouse.mergeBuckets"
DEFAULT_NUM_BUCKETS = 32


def merge_customers(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Parse an upload's valid customer lines and merge them with `upsert_customers`."""
    return upsert_customers(
        warehouse, upload.parse_valid_rows(lines_df, "crm_cust_info", with_place=True)
    )


def upsert_customers(
    warehouse: Warehouse, raw_df: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Upsert raw CRM records into the silver customer table, keeping the latest record per ID.

    Returns the `cst_id` and `change_type` of the customers that were inserted or updated.
    """
    warehouse.create_missing(CUSTOMERS)
    batch = _PendingBatch(warehouse, "crm_cust_info", raw_df, store)
    incoming_df = clean_customers(batch.records)
    buckets = _AffectedBuckets(warehouse, CUSTOMERS, xxhash64("cst_id"), batch.records)
    existing_df = among(buckets.rows, batch.records, "cst_id").withColumn(
        "_stored", lit(True)
    )
    candidates_df = union_all([existing_df, incoming_df]).selectExpr(
        "*",
        "if(count(*) OVER (PARTITION BY cst_id) > 1, 'updated', 'inserted') AS change_type",
    )
    latest_df = get_latest_customer_records(candidates_df, asc_nulls_last("_stored"))
    changes_df = store(latest_df.filter("_stored IS NULL"), "changed-customers")
    if load := batch.begin():
        if not changes_df.isEmpty():
            unchanged_df = anti_join(buckets.rows, changes_df, "cst_id")
            buckets.replace(
                load, union_all([unchanged_df, with_load_timestamp(changes_df)])
            )
        load.publish()
    return changes_df.select("cst_id", "change_type")


def merge_product_versions(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Merge an upload's product versions into the history and recompute effective dates.

    Silver does not retain the raw key or the time of day, which determine version order, so the
    affected products are reprocessed from bronze. They are matched on a hash of the key's two
    parts, which is null-safe. A hash collision only causes an extra product to be reprocessed.
    """
    warehouse.create_missing(PRODUCT_VERSIONS)
    versions_df = upload.parse_valid_rows(lines_df, "crm_prd_info", with_place=True)
    batch = _PendingBatch(warehouse, "crm_prd_info", versions_df, materialize)
    if load := batch.begin():
        key_parts = split_product_key()
        key_hash = xxhash64(*key_parts)
        raw_key_hash = xxhash64(*key_parts.values())
        incoming_df = batch.records.withColumns(key_parts).withColumn(
            "_product", key_hash
        )
        buckets = _AffectedBuckets(warehouse, PRODUCT_VERSIONS, key_hash, incoming_df)
        unchanged_df = anti_join(
            buckets.rows.withColumn("_product", key_hash), incoming_df, "_product"
        )
        bronze_df = warehouse.read("bronze.crm_prd_info").withColumn(
            "_product", raw_key_hash
        )
        history_df = union_all(
            [among(bronze_df, incoming_df, "_product"), batch.records]
        )
        buckets.replace(
            load,
            union_all([unchanged_df, with_load_timestamp(clean_products(history_df))]),
        )
        load.publish()


def add_sales(
    warehouse: Warehouse, lines_df: DataFrame, store: Materializer = materialize
) -> None:
    """Append an upload's valid order lines, recording source file and line in `ADDED_SALES`."""
    warehouse.create_missing(SALES, ADDED_SALES)
    raw_df = upload.parse_valid_rows(lines_df, "crm_sales_details", with_place=True)
    batch = _PendingBatch(warehouse, "crm_sales_details", raw_df, store)
    if load := batch.begin():
        for table in (SALES, ADDED_SALES):
            load.append(table, with_load_timestamp(clean_sales(batch.records)))
        load.publish()


class _PendingBatch:
    """A batch for a bronze table; `records` holds the raw records that have no receipt yet.

    A record is identified by its values, plus its `file_name` and `line_no` when present.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, raw_df: DataFrame, store: Materializer
    ):
        self._warehouse = warehouse
        self._table = f"bronze.{table}"
        self._receipts = f"audit.received_{table}"
        warehouse.adopt(self._table)
        self._full_load = warehouse.parts(self._table)[0]
        self._continues = (
            warehouse.notes(self._receipts).get("since") == self._full_load
        )

        if "file_name" not in raw_df.columns:
            raw_df = raw_df.selectExpr("*", "'' AS file_name", "0L AS line_no")
        record_json = to_json(struct(*schemas.BRONZE[table].names))
        self.records = store(
            raw_df.withColumn("fingerprint", xxhash64(record_json)), "delivery"
        )
        if self._continues:
            join_keys = schemas.RECEIPT.names
            seen_df = store(
                among(warehouse.read(self._receipts), self.records, *join_keys), "seen"
            )
            self.records = store(
                anti_join(self.records, seen_df, *join_keys), "new-records"
            )

    def begin(self) -> StagedLoad | None:
        """Stage the raw records and their receipts in a new load, or return None if empty."""
        if self.records.isEmpty():
            return None
        load = self._warehouse.begin()
        load.append(self._table, self.records)
        (load.append if self._continues else load.write)(self._receipts, self.records)
        load.note(self._receipts, since=self._full_load)
        return load


class _AffectedBuckets:
    """A table's hash buckets affected by `incoming_df`; `rows` holds their current contents."""

    def __init__(
        self, warehouse: Warehouse, table: str, key_hash: Column, incoming_df: DataFrame
    ):
        num_buckets = int(
            warehouse.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_NUM_BUCKETS))
        )
        self._table = table
        self._label = f"bucket_of_{num_buckets}"
        self._bucket = pmod(key_hash, lit(num_buckets))
        affected_ids = {
            row[0] for row in incoming_df.select(self._bucket).distinct().collect()
        }
        unaffected_suffixes = tuple(
            f"/{self._label}={n}" for n in range(num_buckets) if n not in affected_ids
        )
        parts = warehouse.parts(table)
        self._kept = [part for part in parts if part.endswith(unaffected_suffixes)]
        self.rows = warehouse.read_parts(
            table, [part for part in parts if part not in self._kept]
        )

    def replace(self, load: StagedLoad, df: DataFrame) -> None:
        """Overwrite the affected buckets with `df`."""
        load.write_parts(self._table, df, self._label, self._bucket, self._kept)
