"""The warehouse: stored tables with declared schemas, queryable by name in Spark's catalog."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import files, schemas
from tallyhouse.runtime import union_all
from tallyhouse.sources import months
from tallyhouse.sources.folder import LayerReader
from tallyhouse.sources.gold_views import switch_gold_views
from tallyhouse.sources.store import TableStore

DATABASES = (*schemas.LAYERS, "audit")
_GOLD_TABLE_NAMES = {f"gold.{table}" for table in schemas.GOLD}
_FACT_TABLE = f"gold.{months.TABLE}"


class Warehouse(TableStore):
    """The tables under `location`, registered as `bronze.*`, `silver.*`, `gold.*` and `audit.*`.

    Opening a warehouse creates missing databases and points the catalog at the latest published
    loads, which also recovers from an interrupted publish. Warehouses that share a catalog need
    different prefixes: with "test_" the databases are `test_bronze` and so on.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        super().__init__(spark, location)
        self.prefix = prefix
        for database in DATABASES:
            self._create_database(database)
        self.announce_published(self.stored_tables())

    def read(self, name: str) -> DataFrame:
        """A table by its catalog name, such as "gold.fact_sales"."""
        if name in schemas.APPEND_ONLY_TABLES:
            # Spark caches file listings, and streams append files without updating the catalog.
            self.spark.catalog.refreshTable(self.catalog_name(name))
        return self.spark.table(self.catalog_name(name))

    def read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        paths = (f"{self.folder(name)}/{part}" for part in parts)
        if name == _FACT_TABLE:
            return union_all(months.read_months(self.spark, path) for path in paths)
        return self.spark.read.schema(schemas.TABLES[name]).parquet(*paths)

    def sales_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read published fact rows in an inclusive order date range, pruning other months."""
        folder = self.current_folder(_FACT_TABLE)
        if folder is None:
            raise LookupError(
                f"no table {_FACT_TABLE} has been published in {self.location}"
            )
        return months.read_months(self.spark, folder, (start_date, end_date))

    def adopt(self, name: str) -> None:
        """Ensure a table has a published load, creating it empty or copying its external data."""
        self.create_missing(name)
        if self.current_load(name) is None:
            self.replace(name, self.read(name))

    def create_layer(self, layer: str) -> None:
        """Create the tables of a layer that do not exist yet."""
        self.create_missing(*(f"{layer}.{table}" for table in schemas.LAYERS[layer]))

    def create_missing(self, *names: str) -> None:
        """Create each named table that does not exist yet, empty and with its declared schema."""
        if missing_tables := [name for name in names if not self.has(name)]:
            self.clear(*missing_tables)

    def clear(self, *names: str) -> None:
        """Truncate the named tables by publishing an empty load."""
        load = self.begin()
        for name in names:
            files.make_folder(self.spark, load.folder(name))
        load.publish()

    def row_counts(self, layer: str, tables: Iterable[str]) -> dict[str, int]:
        """Return the current row count of each given table in a layer."""
        read_table = self.layer(layer)
        count_dfs = (
            read_table(name).selectExpr(f"'{name}' AS name", "count(*)")
            for name in tables
        )
        return dict(union_all(count_dfs).collect())

    def layer(self, layer: str) -> LayerReader:
        """Return a layer's reader. Gold is pinned to the current snapshot to keep keys consistent."""
        load_ids = self.gold_loads() if layer == "gold" else {}

        def read_table(table: str) -> DataFrame:
            name = f"{layer}.{table}"
            return (
                self.read_parts(name, [load_ids[table]])
                if table in load_ids
                else self.read(name)
            )

        return read_table

    def gold_loads(self) -> dict[str, str]:
        """Return a consistent snapshot of the current load ID of each published gold table."""
        previous_ids, load_ids = None, {}
        while load_ids != previous_ids:
            latest_ids = {
                table: self.current_load(f"gold.{table}") for table in schemas.GOLD
            }
            previous_ids = load_ids
            load_ids = {
                table: load_id for table, load_id in latest_ids.items() if load_id
            }
        return load_ids

    def has(self, name: str) -> bool:
        """Return whether a table exists in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(name))

    def stored_tables(self) -> list[str]:
        """Return the names of the tables that have a published load."""
        table_names = (
            f"{database}.{table}"
            for database in DATABASES
            for table in files.list_folder(self.spark, self.folder(database))
        )
        return [
            name
            for name in table_names
            if name in schemas.TABLES and self.current_folder(name)
        ]

    def catalog_name(self, name: str) -> str:
        """Return the prefixed name of a database or table for use in SQL."""
        return f"{self.prefix}{name}"

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` by name and cast them to their declared types."""
        schema = schemas.TABLES[name]
        missing_columns = [
            column for column in schema.names if column not in df.columns
        ]
        if missing_columns:
            raise ValueError(
                f"rows for {name} lack the columns {', '.join(missing_columns)}"
            )
        return df.to(schema)

    def save(
        self, name: str, df: DataFrame, folder: str, arranged: bool = False
    ) -> DataFrame:
        if name != _FACT_TABLE:
            return super().save(name, df, folder)
        months.write_by_month(df, folder, arranged)
        return months.read_months(self.spark, folder)

    def announce_published(self, names: Collection[str]) -> None:
        for name in set(names) - _GOLD_TABLE_NAMES:
            parts = self.parts(name)
            parts_glob = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
            self.announce(name, f"{self.folder(name)}/{parts_glob}")
        if _GOLD_TABLE_NAMES.intersection(names):
            switch_gold_views(
                self.spark, self.prefix, self.folder("gold"), self.gold_loads()
            )

    def announce(self, name: str, folder: str) -> None:
        """Create or repoint a catalog table over Parquet files, possibly outside the warehouse."""
        table = self.catalog_name(name)
        folder = files.qualify_path(self.spark, folder)
        if self.has(name):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=folder
            )
        else:
            self.spark.catalog.createTable(
                table,
                folder,
                "parquet",
                schemas.TABLES[name],
                schemas.DESCRIPTIONS.get(name),
            )

    def _create_database(self, database: str) -> None:
        name = self.catalog_name(database)
        folder = self.folder(database)
        description = f"The {database} tables of the warehouse in {self.location}"
        if not self.spark.catalog.databaseExists(name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {{description}} LOCATION {{folder}}",
                description=description,
                folder=folder,
            )
        elif self.spark.catalog.getDatabase(name).description != description:
            raise ValueError(
                f"the database {name} is not of {self.location}; choose a prefix"
            )
