"""The table source interface, with Parquet folder and Spark catalog implementations."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.times import start_of_day
from tallyhouse.schema import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS, Entity

_DECLARED_SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    **{entity.staging_table: entity.staging_schema for entity in ENTITIES},
}


class Tables(ABC):
    """Base class for sources of warehouse and staging tables."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table by name."""

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS.table)

    @property
    def accounts(self) -> DataFrame:
        return self.read(ACCOUNTS.table)

    @property
    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS.table)

    def transactions_since(self, start_date: date) -> DataFrame:
        """Return transactions on or after ``start_date``."""
        return self.transactions.filter(
            col("transaction_date") >= start_of_day(start_date)
        )

    def staged(self, entity: Entity) -> DataFrame:
        """Read an entity's staged rows as strings, even if they were loaded with inferred types."""
        df = self.read(entity.staging_table)
        if df.schema == entity.staging_schema:
            return df
        if missing_cols := [name for name in entity.columns if name not in df.columns]:
            raise ValueError(
                f"{entity.staging_table} was loaded without {', '.join(missing_cols)}"
            )
        drop_date = col("drop_date") if "drop_date" in df.columns else lit(None)
        string_cols = [col(name).cast("string") for name in entity.columns]
        return df.select(*string_cols, drop_date.cast("date").alias("drop_date"))


class ParquetFolder(Tables):
    """A folder with one ``<table>.parquet`` file or dataset per table."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.location}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in _DECLARED_SCHEMAS:
            reader = reader.schema(_DECLARED_SCHEMAS[table])
        return reader.parquet(self.path(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows, read back from storage."""
        df.write.mode("overwrite").parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))


class CatalogDatabase(Tables):
    """A Spark catalog database with tables in any format."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame. Unlike ``createDataFrame``, it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows_json = json.dumps(list(rows), default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
