"""Data model for customers, their accounts and account transactions.

Each entity is stored in three layers: as CSV in the landing zone, as strings in staging, and as
typed columns in the warehouse. Key constraints are declared here but not enforced, so primary keys
may be duplicated and foreign keys may be null or orphaned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()

# Categorical values used by the source systems.
ACCOUNT_TYPES = ("Checking", "Savings", "Credit Card", "Investment")
ACCOUNT_STATUSES = ("Active", "Closed", "Frozen")
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Payment", "Fee")


@dataclass(frozen=True)
class Field:
    """A warehouse column definition. ``max_length`` limits string length, in code points."""

    name: str
    type: DataType = TEXT
    max_length: int | None = None


@dataclass(frozen=True)
class Entity:
    """An entity's schema and table names. The first field is the primary key."""

    name: str
    table: str
    fields: tuple[Field, ...]
    parent: Entity | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def quarantine_table(self) -> str:
        """Name of the table for staged rows that cannot be loaded."""
        return f"quarantine_{self.name}"

    @property
    def rejected_records_table(self) -> str:
        """Name of the table for records rejected by loads that bypass staging."""
        return f"rejected_{self.name}"

    @property
    def staging_schema(self) -> StructType:
        """Schema with all columns as strings, followed by the source ``drop_date``."""
        string_fields = [StructField(name, TEXT) for name in self.columns]
        return StructType([*string_fields, StructField("drop_date", DATE)])


CUSTOMERS = Entity(
    "customers",
    "dim_customers",
    (
        Field("customer_id", max_length=36),
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("email", max_length=255),
        Field("address"),
        Field("city", max_length=100),
        Field("country", max_length=100),
        Field("join_date", DATE),
    ),
)

ACCOUNTS = Entity(
    "accounts",
    "dim_accounts",
    (
        Field("account_id", max_length=36),
        Field("customer_id", max_length=36),
        Field("account_type", max_length=50),
        Field("balance", MONEY),
        Field("open_date", DATE),
        Field("status", max_length=20),
    ),
    parent=CUSTOMERS,
)

TRANSACTIONS = Entity(
    "transactions",
    "fact_transactions",
    (
        Field("transaction_id", max_length=36),
        Field("account_id", max_length=36),
        Field("transaction_type", max_length=50),
        Field("amount", MONEY),
        Field("transaction_date", TIMESTAMP),
        Field("merchant_name", max_length=255),
        Field("is_fraud", BOOLEAN),
    ),
    parent=ACCOUNTS,
)

# Listed in dependency order: parents before children.
ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
