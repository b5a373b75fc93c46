"""The source tables and their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketbook.sources.stored import StoredTable

# Maps each action log to its actor ID column.
LOG_ACTORS = {"user_actions": "user_id", "courier_actions": "courier_id"}

_LOG_COLUMNS = {
    "order_id": "bigint",
    "action": "string",
    "time": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "grocery_orders": {
        "order_id": "bigint",
        "creation_time": "timestamp_ntz",
        "product_ids": "array<bigint>",
    },
    "products": {"product_id": "bigint", "name": "string", "price": "decimal(18,2)"},
    "user_actions": {"user_id": "bigint", **_LOG_COLUMNS},
    "courier_actions": {"courier_id": "bigint", **_LOG_COLUMNS},
    "reduced_vat_names": {"name": "string"},
    "product_changes": {
        "change_id": "bigint",
        "product_id": "bigint",
        "change_type": "string",
        "name": "string",
        "price": "decimal(18,2)",
        "changed_at": "timestamp_ntz",
    },
    "export_lines": {"line_id": "bigint", "source_table": "string", "line": "string"},
}


class SchemaError(ValueError):
    """Raised when a source table has an invalid schema or an unsupported storage layout."""


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in SCHEMAS[table].items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


class SourceTables:
    """Reader for a directory of warehouse tables or Parquet datasets named `<table>.parquet`.

    Tables are opened lazily, so only those that a job reads have to exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema.

        The stored schema is validated first, because Spark would read a missing column as nulls.
        """
        stored_table = StoredTable(self.spark, f"{self.folder}/{table}")
        if stored_table.exists:
            df = stored_table.read()
            check_schema(table, df.schema)
        else:
            path = f"{self.folder}/{table}.parquet"
            check_schema(table, self.spark.read.parquet(path).schema)
            df = self.spark.read.schema(get_schema_ddl(table)).parquet(path)
        return df.select(*SCHEMAS[table])

    def stream(self, table: str, **options: int) -> DataFrame:
        """Read a Parquet table as a file stream with its declared schema, oldest files first.

        The table is validated as in `read`, because a stream with no input would silently succeed.
        Warehouse tables are rejected: loads rewrite their files, which would look like new rows.
        """
        if StoredTable(self.spark, f"{self.folder}/{table}").exists:
            raise SchemaError(
                f"{table}: a warehouse table cannot be streamed; use its source"
            )
        self.read(table)
        reader = self.spark.readStream.schema(get_schema_ddl(table)).options(**options)
        # The braces turn the path into a glob, which the file source needs to read a single file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}").select(
            *SCHEMAS[table]
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("grocery_orders")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def user_actions(self) -> DataFrame:
        return self.read("user_actions")

    @cached_property
    def courier_actions(self) -> DataFrame:
        return self.read("courier_actions")

    @cached_property
    def reduced_vat_names(self) -> DataFrame:
        return self.read("reduced_vat_names")

    @cached_property
    def product_changes(self) -> DataFrame:
        return self.read("product_changes")

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.read("export_lines")
