"""Source table schemas and lookup by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "fact_sales": (
        "time_key bigint, customer_key bigint, product_key bigint, warehouse_key bigint, "
        "net_sales double, shipped_cases double, case_ship_weight double, loaded_at timestamp_ntz"
    ),
    "dim_time": "time_key bigint, cal_date date, week_start date",
    "fiscal_calendar": "acc_year int, week_start date, acc_week_number int, week_day_number int",
    "dim_customers": "customer_key bigint, customer_name string, division string",
    "dim_warehouses": "warehouse_key bigint, warehouse string",
    "dim_products": "product_key bigint, commodity_key bigint",
    "dim_commodities": "commodity_key bigint, commodity string",
    "transfer_header": (
        "reference_number bigint, ship_date int, from_warehouse string, to_warehouse string"
    ),
    "transfer_detail": "reference_number bigint, product string, receive_quantity double",
    "product_master": "product string, commodity string, product_class string",
    "labor_documents": (
        "file_id bigint, saved_at timestamp_ntz, file_kind string, file_name string, "
        "file_text string"
    ),
    "time_exports": (
        "file_id bigint, saved_at timestamp_ntz, file_kind string, file_name string, "
        "warehouse string, file_bytes binary"
    ),
    "pto_factors": "factor_id bigint, warehouse string, acc_year int, pto_factor double",
}


def conform_to_source_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns from an external system to match the named source table's schema."""
    fields = StructType.fromDDL(SCHEMAS[name])
    return df.select([df[field.name].cast(field.dataType) for field in fields])


class Tables:
    """Registry of source tables, accessed by name, for example ``tables["fact_sales"]``.

    A table is read from ``<root>/<name>.parquet``, a file or a folder, unless it is overridden with
    a DataFrame. Overrides let a job read from a database (:mod:`percase.sources.jdbc`) or from
    folders of raw files (:mod:`percase.sources.file_folders`). A table's files are listed once,
    so all steps of a job see the same snapshot even while new files arrive.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, **overrides: DataFrame
    ) -> None:
        unknown = sorted(set(overrides) - set(SCHEMAS))
        if unknown:
            raise ValueError(
                f"unknown tables {unknown}; expected some of {sorted(SCHEMAS)}"
            )
        self.spark = spark
        self.root = root
        self._given = overrides
        self._paths: dict[str, str] = {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        """Resolve a job's ``source`` argument, either a folder path or an existing instance."""
        return source if isinstance(source, Tables) else cls(spark, str(source))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, for example by one batch of their rows."""
        updated = Tables(self.spark, self.root, **(self._given | overrides))
        updated._paths, updated._opened = self._paths, self._opened
        return updated

    def stored_at(self, name: str, path: str) -> Tables:
        """Return a copy that reads the named table from the Parquet file or folder at ``path``."""
        overrides = {
            table_name: df
            for table_name, df in self._given.items()
            if table_name != name
        }
        updated = Tables(self.spark, self.root, **overrides)
        updated._paths = self._paths | {name: str(path)}
        return updated

    def path(self, name: str) -> str | None:
        """Return the table's path, or None if it is not read from files."""
        if name in self._given:
            return None
        return self._paths.get(
            name, self.root and f"{self.root.rstrip('/')}/{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self.path(name) is None:
            raise ValueError(
                f"table {name} was not given, and there is no source folder"
            )
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]


Source = str | Tables
