"""A common interface to published and derived star schemas for analyses, reports and checks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from tallyhouse.operators.lookup import attach, lookup
from tallyhouse.plans.dimensions import DIMENSIONS, SURROGATE_KEYS, DimensionSpec
from tallyhouse.plans.fact import (
    FACT_COLUMNS,
    FACT_TABLE,
    join_dimensions,
    build_order_lines,
)
from tallyhouse.plans.silver import SilverLayer
from tallyhouse.runtime import run_in_parallel, materialize
from tallyhouse.sources.folder import LayerReader

HAS_ORDER_DATE = "order_date IS NOT NULL"

# Aggregates fact rows by the given key column and, optionally, additional grouping columns.
Aggregator = Callable[[DataFrame, str], DataFrame]


def make_aggregator(
    *agg_exprs: str, by: Sequence[Column | str] = (), where: str = "true"
) -> Aggregator:
    """Create an aggregator that applies SQL aggregate expressions to fact rows matching `where`."""
    return (
        lambda sales_df, key_col: sales_df.filter(where)
        .groupBy(key_col, *by)
        .agg(*map(expr, agg_exprs))
    )


class Star(ABC):
    """A snapshot of the two dimensions and the fact table.

    Callers request the dimension columns they need, including surrogate keys, and the
    implementation decides how to compute them.
    """

    @abstractmethod
    def dimension(self, spec: DimensionSpec, *columns: str) -> DataFrame:
        """Return the requested columns of a dimension."""

    @abstractmethod
    def fact(self) -> DataFrame:
        """Return the fact table with its published schema."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return every order line at least once, which suffices for min/max and distinct values."""

    @abstractmethod
    def sales(self, *columns: str) -> DataFrame:
        """Return fact rows with order numbers, dates, amounts and the requested columns."""

    @abstractmethod
    def per(
        self,
        spec: DimensionSpec,
        aggregator: Aggregator,
        *columns: str,
        repeats_matter: bool = True,
    ) -> DataFrame:
        """Aggregate sales per dimension row, then join that dimension's requested columns.

        Requested columns of the other dimension are available to the aggregator. Unmatched sales
        produce one or more rows where `known` is false and the dimension columns are null.
        If `repeats_matter` is false, the aggregator may receive `lines` instead of the fact rows.
        """

    def prepared(self, *columns: str) -> Star:
        """Return this star schema prepared for repeated or concurrent queries on `columns`."""
        return self

    def excerpt(self, *columns: str) -> Star:
        """Materialize the keys and the requested fact and dimension columns for repeated scans."""
        required_cols = {*SURROGATE_KEYS, *columns}
        star = self.prepared(*required_cols)
        tables = {
            spec.table: star.dimension(spec, *spec.among(required_cols))
            for spec in DIMENSIONS
        }
        sales_df = star.fact().select(
            *(name for name in FACT_COLUMNS if name in required_cols)
        )
        tables[FACT_TABLE] = materialize(sales_df, FACT_TABLE)
        return StoredStar(tables.get)


class StoredStar(Star):
    """A snapshot of the star schema in a gold layer, unaffected by later publishes.

    Aggregations group by surrogate key, so all unmatched sales fall under a single null key.
    """

    def __init__(self, gold: LayerReader):
        self._dimensions = {spec: gold(spec.table) for spec in DIMENSIONS}
        self._fact = gold(FACT_TABLE)

    def dimension(self, spec: DimensionSpec, *columns: str) -> DataFrame:
        return self._dimensions[spec].selectExpr(*columns)

    def fact(self) -> DataFrame:
        return self._fact

    def lines(self) -> DataFrame:
        return self._fact

    def sales(self, *columns: str) -> DataFrame:
        sales_df = self._fact
        for spec in DIMENSIONS:
            if attributes := spec.attributes_among(columns):
                dim_df = self.dimension(spec, spec.key, *attributes)
                sales_df = lookup(sales_df, spec.key, dim_df, typical_rows=self._fact)
        return sales_df

    def per(
        self,
        spec: DimensionSpec,
        aggregator: Aggregator,
        *columns: str,
        repeats_matter: bool = True,
    ) -> DataFrame:
        attributes = spec.attributes_among(columns)
        totals_df = aggregator(
            self.sales(*set(columns).difference(attributes)), spec.key
        )
        if attributes:
            totals_df = attach(
                totals_df, spec.key, self.dimension(spec, spec.key, *attributes)
            )
        return totals_df.withColumn("known", isnotnull(spec.key))


class DerivedStarSchema(Star):
    """A star schema view over silver that builds only what each query needs.

    Surrogate keys are assigned only when requested. If none of a dimension's columns are requested,
    only its few duplicate business keys are joined, to preserve fan-out. Aggregations group by
    business key, so the dimension being grouped on is never joined to the order lines.
    """

    def __init__(self, spark: SparkSession, silver: SilverLayer):
        self._spark = spark
        self._silver = silver
        self._rows = cache(lambda spec: spec.rows(silver))
        self._repeated = cache(
            lambda spec: materialize(spec.repeated(silver), "repeated")
        )
        self._parts: dict[DimensionSpec, DataFrame] = {}
        self._sales: dict[frozenset[str], DataFrame] = {}

    def dimension(self, spec: DimensionSpec, *columns: str) -> DataFrame:
        return self._part(spec, columns, store=False).selectExpr(*columns)

    def fact(self) -> DataFrame:
        return self.sales(*SURROGATE_KEYS).selectExpr(*FACT_COLUMNS)

    def lines(self) -> DataFrame:
        return build_order_lines(self._silver("crm_sales_details"))

    def sales(self, *columns: str) -> DataFrame:
        requested_cols = frozenset(columns)
        if requested_cols not in self._sales:
            self._sales[requested_cols] = join_dimensions(
                self.lines(), self._tables(requested_cols)
            )
        return self._sales[requested_cols]

    def per(
        self,
        spec: DimensionSpec,
        aggregator: Aggregator,
        *columns: str,
        repeats_matter: bool = True,
    ) -> DataFrame:
        required_cols = {spec.business_key, *columns}
        specs = [
            candidate
            for candidate in DIMENSIONS
            if repeats_matter or candidate.among(required_cols)
        ]
        lookup_tables = self._tables(required_cols, specs)
        dim_df = lookup_tables.pop(spec).withColumn("known", lit(True))
        totals_df = aggregator(
            join_dimensions(self.lines(), lookup_tables), spec.business_key
        )
        return attach(totals_df, spec.business_key, dim_df).fillna(False, "known")

    def prepared(self, *columns: str) -> Star:
        self._tables(columns)
        return self

    def _tables(
        self, columns: Collection[str], specs: Sequence[DimensionSpec] = DIMENSIONS
    ) -> dict[DimensionSpec, DataFrame]:
        """Return the dimension lookup tables needed to build fact rows with `columns`."""

        def build_lookup_table(spec: DimensionSpec) -> DataFrame:
            if not spec.among(columns):
                return self._repeated(spec)
            required_cols = spec.among({spec.business_key, *columns})
            return self._part(spec, required_cols, store=True).selectExpr(
                *required_cols
            )

        lookup_tables = run_in_parallel(
            self._spark, [partial(build_lookup_table, spec) for spec in specs]
        )
        return dict(zip(specs, lookup_tables, strict=True))

    def _part(
        self, spec: DimensionSpec, columns: Collection[str], store: bool
    ) -> DataFrame:
        """Return a dimension with at least `columns`.

        Results that have surrogate keys or are materialized are cached for later requests.
        """
        if spec in self._parts and set(columns) <= set(self._parts[spec].columns):
            return self._parts[spec]
        if spec.key in columns:
            dim_df = spec.numbered(self._rows(spec), columns)
        elif store:
            dim_df = materialize(self._rows(spec).selectExpr(*columns), spec.table)
        else:
            return self._rows(spec)
        self._parts[spec] = dim_df
        return dim_df
